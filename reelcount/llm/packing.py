"""Packing documents into fixed-length token sequences with little padding.

Documents are tokenised, closed with an end id and cut into pieces of at most
one sequence.  Pieces are packed over the histogram of their lengths, not one
by one: lengths are placed from the longest to the shortest, each into the
packs that are shortest so far, and whole counts of equal packs are updated
at once.  The histogram has as many rows as a sequence has tokens, so the
packing step is the same small piece of work for any corpus.  The resulting
patterns are then joined back to the pieces: the k-th piece of a length takes
the k-th place made for that length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcount.llm.tables import hash_range, running_total, stored
from reelcount.llm.words import hash_spans, slices, text_bytes, word_spans


_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
#: Not the apostrophe: contractions such as 's are tokens of their own.
_MARK = np.array([32 < b < 127 and not chr(b).isalnum() and b != 0x27 for b in range(256)])


def _parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words, cut further between letters and punctuation."""
    starts, ends = word_spans(data, offsets)
    letter, mark = _LETTER[data], _MARK[data]
    cuts = np.flatnonzero((letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])) + 1
    cuts = cuts[offsets[np.searchsorted(offsets, cuts)] != cuts]
    return np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))


class WordIds:
    """Token ids of texts, encoding each distinct part of a word once.

    For tokenizers that fold case and never join tokens across white space or
    between letters and punctuation.  At most ``most`` parts are remembered;
    then the memory starts afresh.  Texts that spell out one of the
    tokenizer's special tokens are cut at white space only.
    """

    def __init__(self, path: str, most: int = 300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        count = np.array([len(x) for x in found], np.int64)
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, np.fromiter(
            (i for x in found for i in x), np.uint32, int(count.sum()))])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known)
        self.known = known[order]
        self.first = np.concatenate([self.first, first])[order]
        self.count = np.concatenate([self.count, count])[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in one array, and where each row starts (plus the end)."""
        raw = data.tobytes()
        special = any(token in raw for token in self.special)
        starts, ends = word_spans(data, offsets) if special else _parts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        distinct, one, word = np.unique(hash_spans(data, starts, ends, lower=True),
                                        return_index=True, return_inverse=True)
        if len(self.known) > self.most:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            text = [data[starts[i]:ends[i]].tobytes().decode("utf-8", "replace")
                    for i in one[new]]
            self._learn(distinct[new], text)
            at = np.searchsorted(self.known, distinct)
        place = at[word]
        count = self.count[place]
        total = np.concatenate([[0], np.cumsum(count)])
        source = np.repeat(self.first[place] - total[:-1], count) + np.arange(total[-1])
        return self.ids[source], total[np.searchsorted(starts, offsets)]


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str, text_col: str,
                 length: int, end_id: int) -> DataFrame:
    """Documents as pieces of at most ``length`` ids, each document ending in ``end_id``.

    Rows: ``id_col``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers)
    and ``doc_tokens``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for i, j in slices(offsets):
                ids, at = words.encode(data[offsets[i]:offsets[j]],
                                       offsets[i:j + 1] - offsets[i])
                row, start, size, crc, total = [], [], [], [], []
                for k in range(j - i):
                    own = np.append(ids[at[k]:at[k + 1]], np.uint32(end_id)).astype("<u4")
                    for s in range(0, len(own), length):
                        piece = own[s:s + length]
                        row.append(i + k)
                        start.append(s)
                        size.append(len(piece))
                        crc.append(zlib.crc32(piece.tobytes()))
                        total.append(len(own))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())),
                     *(pa.array(x, pa.int64()) for x in (start, size, crc, total))],
                    [id_col, "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack_lengths(histogram: dict[int, int], most: int) -> list[tuple[int, list[int]]]:
    """Patterns ``(count, lengths)`` that hold every length of the histogram once.

    Lengths go from longest to shortest into the shortest packs that have
    room; a pattern stands for ``count`` equal packs.
    """
    by_room: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, packs in by_room.items() if packs and r >= length), default=None)
            if room is None:
                by_room[most - length].append((left, [length]))
                break
            count, lengths = by_room[room].pop()
            used = min(count, left)
            if count > used:
                by_room[room].append((count - used, lengths))
            by_room[room - length].append((used, [*lengths, length]))
            left -= used
    return [pack for packs in by_room.values() for pack in packs]


def _places(patterns: list[tuple[int, list[int]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), by length and rank."""
    given: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, given[length], sequence, offset))
            given[length] += count
            offset += length
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def packed(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
           length: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of all documents with their place in the packed sequences.

    Adds ``sequence_id`` (from 0) and ``offset`` to the columns of
    ``token_pieces``; within a sequence, pieces follow each other without a
    gap from offset 0.  A NULL or empty text is a document of one id, the end
    id.  Repeated rows are packed as often as they occur; an empty table
    gives no sequences.
    """
    pieces = stored(token_pieces(docs, tokenizer, id_col, text_col, length, end_id), "pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    places = _places(pack_lengths(counts, length))
    order = pieces.withColumn("_hash", F.xxhash64(id_col, "start")).withColumn("_one", F.lit(1))
    ranked = running_total(order, "length", "_hash", "_one", "_rank", hash_range("_hash"))
    columns = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide = 1 << 44
        keys = places[:, 0] * wide + places[:, 1]
        for batch in batches:
            size, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy()
                          for c in ("length", "_rank"))
            at = np.searchsorted(keys, size * wide + rank, side="right") - 1
            sequence = places[at, 2] + rank - places[at, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(len(columns))), pa.array(sequence),
                 pa.array(places[at, 3])], [*columns, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.select(*columns, "_rank").mapInArrow(
        run, f"{fields}, sequence_id long, offset long")
