"""Token ids of documents in compressed binary files with random access.

A folder holds

* ``dictionary``: a zstandard dictionary shared by all documents, trained on
  serialized id arrays,
* ``parts/*.ids``: a header (magic, bytes per id, SHA-256 of the dictionary), then
  one zstandard frame per document, documents in ascending order of their id,
* ``index``: a Parquet table with each document's file, position, length and
  number of ids, and ``start``, the number of ids of all documents before it.

A short document is read by seeking to its frame.  A frame carries a checksum,
and a file is refused unless its header names the dictionary at hand.  Tasks
write files under names of their own and the index lists those of finished
tasks, so a lost executor leaves at most a file that nothing refers to.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcount.llm.packing import WordIds
from reelcount.llm.tables import stored
from reelcount.llm.words import slices, text_bytes

MAGIC = b"TOKENIDS"
_HEADER = len(MAGIC) + 1 + 32


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


def serialized_ids(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, end_id: int,
                   dictionary: bytes | None) -> DataFrame:
    """Rows ``(id_col, n_tokens, width, data)``: the ids of each document and ``end_id``.

    ``data`` holds little-endian integers of ``width`` bytes, compressed when
    there is a dictionary (an empty one stands for plain compression).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer)
        width = 2 if max(words.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        pack = bytes if dictionary is None else compressor(dictionary).compress
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for i, j in slices(offsets):
                ids, at = words.encode(data[offsets[i]:offsets[j]],
                                       offsets[i:j + 1] - offsets[i])
                ids = np.insert(ids, at[1:], end_id).astype(f"<u{width}")
                at = at + np.arange(len(at))
                rows = [pack(ids[a:b].tobytes()) for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:j], pa.array(np.diff(at)),
                     pa.array(np.full(j - i, width, np.int32)), pa.array(rows, pa.binary())],
                    [id_col, "n_tokens", "width", "data"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n_tokens long, width int, data binary")


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)


def trained_dictionary(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, end_id: int,
                       sample: int = 1000, most_bytes: int = 32_768,
                       size: int = 65_536) -> bytes:
    """A dictionary for short documents, trained on a bounded sample of them.

    The sample is drawn by hash from the texts of at most ``most_bytes`` bytes.
    Too few texts to train on are used as they are; none give an empty
    dictionary.  The sample affects the size of the files only.
    """
    short = docs.where(F.octet_length(text_col).between(1, most_bytes))
    drawn = short.orderBy(F.xxhash64(id_col, text_col)).limit(sample)
    rows = serialized_ids(drawn, tokenizer, id_col, text_col, end_id, None).select("data").collect()
    samples = [bytes(r[0]) for r in rows]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 2) -> None:
    """Encode every text, end it with ``end_id`` and write the folder described above.

    NULL and empty texts are documents of the end id alone.  NULL ids come
    first; rows with the same id follow each other by length and content.  An
    empty table gives a folder without parts.  ``folder`` is a path or URI that
    all nodes share; an index that exists already is not overwritten.
    """
    dictionary = trained_dictionary(docs, tokenizer, id_col, text_col, end_id)
    digest = hashlib.sha256(dictionary).digest()
    system, path = _located(folder)
    system.create_dir(f"{path}/parts", recursive=True)
    with system.open_output_stream(f"{path}/dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}.ids"
        out, position, before = None, _HEADER, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                out = _located(folder)[0].open_output_stream(f"{path}/parts/{name}")
                out.write(MAGIC + bytes([batch.column(2)[0].as_py()]) + digest)
            data, offsets = text_bytes(batch.column(3))
            out.write(data.tobytes())
            tokens = batch.column(1).to_numpy()
            starts = before + np.cumsum(tokens) - tokens
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(tokens), part, np.int64)),
                 pa.array([name] * len(tokens)), pa.array(position + offsets[:-1]),
                 pa.array(np.diff(offsets)), batch.column(1), pa.array(starts)],
                [id_col, "part", "file", "position", "n_bytes", "n_tokens", "start"])
            position, before = position + int(offsets[-1]), before + int(tokens.sum())
        if out is not None:
            out.close()

    coded = stored(serialized_ids(docs, tokenizer, id_col, text_col, end_id, dictionary)
                   .withColumn("_row", F.monotonically_increasing_id()), "frames")
    order = [F.col(id_col), F.col("n_tokens"), F.xxhash64("data"), F.col("_row")]
    kind = docs.schema[id_col].dataType.simpleString()
    written = stored(coded.repartitionByRange(*order).sortWithinPartitions(*order).drop("_row")
                     .mapInArrow(write, f"`{id_col}` {kind}, part long, file string, position long, "
                                        "n_bytes long, n_tokens long, start long"), "written")
    # One row per file: adding these up takes no more room than listing the folder.
    files = written.groupBy("part").agg(F.sum("n_tokens").alias("_sum"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    (written.join(F.broadcast(files), "part")
     .withColumn("start", F.col("start") + F.col("_before")).drop("_before", "part")
     .write.parquet(f"{folder}/index"))


def read_token_files(spark: SparkSession, folder: str, wanted: DataFrame | None = None,
                     chunk: int = 4 << 20) -> DataFrame:
    """Documents of a folder: their id, ``start`` and ``ids`` (little-endian 32-bit integers).

    With ``wanted``, a table with the ids of some documents, only their frames
    are read.  Frames that follow each other are read together, up to about
    ``chunk`` bytes at a time.
    """
    index = spark.read.parquet(f"{folder}/index")
    id_col = index.columns[0]
    if wanted is not None:
        index = index.join(wanted.select(id_col), id_col, "left_semi")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _located(folder)
        with system.open_input_stream(f"{path}/dictionary") as src:
            dictionary = src.read()
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        unpack = zstandard.ZstdDecompressor(dict_data=shared).decompress
        name, file, width = None, None, 0
        for batch in batches:
            names = batch.column(2).to_pylist()
            position, size = batch.column(3).to_numpy(), batch.column(4).to_numpy()
            i = 0
            while i < len(names):
                j, total = i + 1, size[i]
                while (j < len(names) and names[j] == names[i] and total < chunk
                       and position[j] == position[j - 1] + size[j - 1]):
                    total += size[j]
                    j += 1
                if names[i] != name:
                    if file is not None:
                        file.close()
                    name, file = names[i], system.open_input_file(f"{path}/parts/{names[i]}")
                    header = file.read_at(_HEADER, 0)
                    if header[:8] != MAGIC or header[9:] != hashlib.sha256(dictionary).digest():
                        raise ValueError(f"{name}: written with another dictionary")
                    width = header[8]
                data = memoryview(file.read_at(int(total), int(position[i])))
                at = position[i:j] - position[i]
                ids = [np.frombuffer(unpack(data[a:a + n]), f"<u{width}").astype("<u4").tobytes()
                       for a, n in zip(at, size[i:j])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:j], batch.column(1)[i:j], pa.array(ids, pa.binary())],
                    [id_col, "start", "ids"])
                i = j

    kind = index.schema[id_col].dataType.simpleString()
    return index.select(id_col, "start", "file", "position", "n_bytes").mapInArrow(
        read, f"`{id_col}` {kind}, start long, ids binary")
