"""Removal of long passages that occur more than once in a corpus.

A byte is removed when a string of ``length`` bytes that covers it also starts
anywhere else, in the same document or another.  Sorting every suffix of a
corpus would move it many times over, so the work is divided by content:

1. Documents equal to another one are settled by their digest; one of each
   group stays in the search.
2. In every stretch of ``length`` bytes, the 50-byte gram with the smallest
   hash is marked.  Two equal strings have equal grams and so the same
   smallest one; they meet under its hash.  Most marks occur once and end
   here.
3. The surroundings of the other marks (all strings that can have the mark as
   theirs lie within) are compared by hash.  Equal surroundings are settled.
4. Distinct surroundings under one hash are gathered, their suffixes are
   sorted in two stages (see ``suffixes``), and neighbours with a common
   prefix of ``length`` bytes are repeats.

Surroundings of a mark that more than ``most_apart`` different places share,
such as the edges of a passage found everywhere, would make one group too
large for a task.  Their strings are counted by hash instead, in blocks that are
cut smaller only where a repeat begins or ends.  This spreads over all tasks and
finds the same repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcount.llm.suffixes import PrefixHash, suffix_order
from reelcount.llm.tables import rows_of, stored
from reelcount.llm.words import mix, slices, text_bytes

GRAM = 50
#: Positions are packed into this many bits beside the hash of a gram.
PLACE_BITS = 24


def _smallest(grams: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest gram in every window of ``width`` grams.

    Takes up to ``2 ** PLACE_BITS`` grams.
    """
    n = len(grams)
    low = np.uint64((1 << PLACE_BITS) - 1)
    keys = (grams & ~low) | np.arange(n, dtype=np.uint64)
    padded = np.full(-(-n // width) * width, ~np.uint64(0))
    padded[:n] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = n - width + 1
    return (np.minimum(behind[:last], ahead[width - 1: width - 1 + last]) & low).astype(np.int64)


def _marks(grams: np.ndarray, width: int) -> np.ndarray:
    """Marked positions: one smallest gram in every window, few where grams repeat."""
    # Long texts are taken in pieces that overlap so that each window lies within one.
    most = 1 << PLACE_BITS
    found = np.unique(np.concatenate([
        _smallest(grams[i:i + most], width) + i
        for i in range(0, len(grams) - width + 1, most - width + 1)]))
    if len(found) < 3:
        return found
    # In periodic text the smallest gram repeats every few bytes; one per window is enough.
    equal = grams[found[1:]] == grams[found[:-1]]
    if not equal.any():
        return found
    keep, last = [int(found[0])], int(found[0])
    positions, equal = found.tolist(), equal.tolist()
    for k in range(1, len(positions)):
        following = k + 1 < len(positions) and equal[k]
        if not (equal[k - 1] and following and positions[k + 1] - last <= width):
            last = positions[k]
            keep.append(last)
    return np.array(keep)


def _marked(texts: DataFrame, length: int) -> DataFrame:
    """Rows ``(doc, at, mark, around)``: marks and the hash of their surroundings."""
    width = length - GRAM + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for i, j in slices(offsets, 1 << 20):
                part, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
                hashes = PrefixHash(part)
                grams = hashes.windows(GRAM)
                rows, places = [], []
                for k in np.flatnonzero(np.diff(at) >= length):
                    found = _marks(grams[at[k]:at[k + 1] - GRAM + 1], width) + at[k]
                    rows.append(np.full(len(found), k))
                    places.append(found)
                if not rows:
                    continue
                row, place = np.concatenate(rows), np.concatenate(places)
                low = np.maximum(place - (length - GRAM), at[row])
                high = np.minimum(place + length, at[row + 1])
                around = mix(hashes(low, high) + (place - low).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + i)), pa.array(place - at[row]),
                     pa.array(grams[place].view(np.int64)), pa.array(around.view(np.int64))],
                    ["doc", "at", "mark", "around"])

    return texts.select("doc", "text").mapInArrow(run, "doc long, at long, mark long, around long")


def _surroundings(texts: DataFrame, length: int) -> DataFrame:
    """The bytes around each of the ``places`` (at, mark, crowded) of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            places = batch.column(2)
            row = np.repeat(np.arange(batch.num_rows), np.diff(places.offsets.to_numpy()))
            flat = places.flatten()
            place = flat.field("at").to_numpy()
            low = np.maximum(place - (length - GRAM), 0)
            high = np.minimum(place + length, np.diff(offsets)[row])
            for i in range(0, len(row), 20_000):
                cut = slice(i, i + 20_000)
                parts = [data[a:b].tobytes() for a, b in
                         zip((offsets[row] + low)[cut].tolist(), (offsets[row] + high)[cut].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [flat.field("mark")[cut], flat.field("crowded")[cut],
                     batch.column(0).take(pa.array(row[cut])), pa.array(place[cut]),
                     pa.array(low[cut]), pa.array(parts, pa.binary())],
                    ["mark", "crowded", "doc", "at", "start", "bytes"])

    return texts.select("doc", "text", "places").mapInArrow(
        run, "mark long, crowded boolean, doc long, at long, start long, bytes binary")


def _place_ids(docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return mix(docs.view(np.uint64)) + starts.astype(np.uint64)


def _runs(doc: np.ndarray, start: np.ndarray, length: int) -> pa.RecordBatch:
    """Merge repeated strings at consecutive starts into ranges ``(doc, low, high)``."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[first]), pa.array(start[first]), pa.array(start[last[:len(first)]] + length)],
        ["doc", "low", "high"])


def repeats_within(texts: list[bytes], docs: np.ndarray, starts: np.ndarray,
                   length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places ``(doc, start)`` of the strings of ``length`` bytes found at two places or more.

    ``texts`` are parts of documents that begin at ``starts``; parts may overlap.
    """
    sizes = np.array([len(t) for t in texts])
    text = np.frombuffer(b"".join(texts), np.uint8)
    hashes = PrefixHash(text)
    order = suffix_order(text, length, hashes)
    begin = np.cumsum(sizes) - sizes
    of = np.repeat(np.arange(len(texts)), sizes)
    order = order[order + length <= (begin + sizes)[of[order]]]
    if not len(order):
        return docs[:0], starts[:0]
    # Neighbours with a common prefix of the whole length form one class.
    prefix = hashes(order, order + length)
    first = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
    part = of[order]
    place = starts[part] + order - begin[part]
    ids = _place_ids(docs[part], place)
    several = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first)
    chosen = np.repeat(several, np.diff(np.append(first, len(order))))
    return docs[part][chosen], place[chosen]


def _sorted_groups(parts: DataFrame, length: int) -> DataFrame:
    """Ranges of repeats among the surroundings that share a mark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle(table: pa.Table) -> pa.RecordBatch:
            return _runs(*repeats_within(table.column("bytes").to_pylist(),
                                         table.column("doc").to_numpy(),
                                         table.column("start").to_numpy(), length), length)

        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            # Whole marks are sorted together, about a megabyte at a time.
            mark = held.column("mark").to_numpy()
            ends = np.append(np.flatnonzero(mark[1:] != mark[:-1]) + 1, len(mark))
            size = np.cumsum(pc.binary_length(held.column("bytes")).to_numpy())
            done = 0
            for k, end in enumerate(ends[:-1]):
                if size[ends[k + 1] - 1] - (size[done - 1] if done else 0) > 1 << 20:
                    yield settle(held.slice(done, end - done))
                    done = int(end)
            held = held.slice(done)
        if held is not None and len(held):
            yield settle(held)

    return (parts.repartition("mark").sortWithinPartitions("mark")
            .select("mark", "doc", "start", "bytes")
            .mapInArrow(run, "doc long, low long, high long"))


def _counted_strings(parts: DataFrame, length: int, ways: int = 8) -> DataFrame:
    """The same ranges for crowded marks, from counts of hashes.

    The strings that hold a mark are taken in blocks of consecutive starts.
    If another place has all the bytes of a block, each of its strings is a
    repeat; if none has the bytes common to all its strings, none is.  Only
    the blocks between these two are cut into ``ways`` smaller ones, so a
    place costs a few rows per level instead of one for each string.
    """
    span = length - GRAM + 1
    blocks = parts.select("mark", "doc", "at", "start", "bytes", F.lit(1 - span).alias("first"),
                          F.lit(1).alias("end"))
    found = []
    while not found or span > 1:
        span = -(-span // ways)
        blocks = blocks.withColumn("first", F.explode(F.sequence(
            F.col("first"), F.col("end") - 1, F.lit(span)))).withColumn(
            "end", F.least(F.col("first") + span, "end"))
        low = F.greatest(F.col("at") + F.col("first"), "start")
        high = F.least(F.col("at") + F.col("end") - 1 + length,
                       F.col("start") + F.octet_length("bytes"))
        blocks = blocks.withColumn("low", low).withColumn("high", high).where(
            F.col("high") - F.col("low") >= length)

        def piece(begin: Column, end: Column) -> Column:
            return F.substring("bytes", (begin - F.col("start") + 1).cast("int"),
                               (end - begin).cast("int"))

        whole = piece(F.col("low"), F.col("high"))
        common = piece(F.col("at") + F.col("end") - 1, F.col("at") + F.col("first") + length)
        blocks = stored(blocks.select(
            "mark", "doc", "at", "first", "end", "low", "high", F.col("low").alias("start"),
            F.xxhash64("first", common).alias("common"),
            F.xxhash64("first", F.col("low") - F.col("at"), whole).alias("whole"),
            whole.alias("bytes")), "blocks")
        place = F.struct("doc", "at")
        kinds = stored(blocks.groupBy("mark", "common", "whole").agg(
            F.min(place).alias("one"), (F.min(place) != F.max(place)).alias("several")), "kinds")
        found.append(blocks.join(kinds.where("several"), ["mark", "common", "whole"], "left_semi")
                     .select("doc", "low", "high"))
        mixed = kinds.groupBy("mark", "common").count().where("count > 1")
        ahead = kinds.join(mixed, ["mark", "common"], "left_semi").select(
            "mark", "common", "whole", "one.doc", "one.at")
        blocks = blocks.join(ahead, ["mark", "common", "whole", "doc", "at"], "left_semi")
    return reduce(DataFrame.unionByName, found)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length: int = 400, most_apart: int = 2000) -> DataFrame:
    """Every document without its repeated passages.

    Texts are taken as UTF-8 bytes; NULL counts as empty.  Returns
    ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` (of the remaining bytes) and ``spans`` (the removed ranges,
    end exclusive).  Ids must be whole numbers; repeated rows count as copies
    of each other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), text.alias("text"))
    digests = stored(texts.select("doc", F.octet_length("text").cast("long").alias("n_bytes"),
                                  F.sha2("text", 256).alias("digest")), "digests")
    copies = (digests.where(F.col("n_bytes") >= length).groupBy("digest")
              .agg(F.count(F.lit(1)).alias("copies"), F.min("doc").alias("first"))
              .where("copies > 1"))
    found = digests.join(copies, "digest", "left")
    others = found.where(F.col("doc") != F.col("first")).select("doc")

    marks = stored(_marked(texts, length).join(others, "doc", "left_anti"), "marks")
    around = marks.groupBy("mark", "around").agg(
        F.count(F.lit(1)).alias("same"), F.min(F.struct("doc", "at")).alias("one"))
    apart = (around.groupBy("mark").agg(F.count(F.lit(1)).alias("apart"), F.sum("same").alias("n"))
             .where("n > 1"))
    groups = stored(around.join(apart, "mark"), "groups")
    equal = (marks.join(groups.where("same > 1").select("mark", "around"), ["mark", "around"],
                        "left_semi")
             .join(digests.select("doc", "n_bytes"), "doc")
             .select("doc", F.greatest(F.col("at") - (length - GRAM), F.lit(0)).alias("low"),
                     F.least(F.col("at") + length, "n_bytes").alias("high")))

    places = stored(groups.where("apart > 1").select(
        "one.doc", F.struct("one.at", "mark", (F.col("apart") > most_apart).alias("crowded"))
        .alias("place")).groupBy("doc").agg(F.collect_list("place").alias("places")), "places")
    parts = stored(_surroundings(rows_of(texts, places, "doc").join(places, "doc"), length), "parts")
    ranges = (equal.unionByName(_sorted_groups(parts.where(~F.col("crowded")), length))
              .unionByName(_counted_strings(parts.where("crowded"), length)))
    spans = stored(ranges.where(F.col("high") - F.col("low") >= length).distinct().groupBy("doc")
                   .agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("ranges")),
                   "ranges")
    cut = _cut(rows_of(texts.join(others, "doc", "left_anti"), spans, "doc").join(spans, "doc"))

    whole = F.col("copies").isNotNull()
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    out = found.join(cut, "doc", "left")
    full = F.array(F.struct(F.lit(0).cast("long").alias("low"), F.col("n_bytes").alias("high")))
    none = F.array().cast("array<struct<low:bigint,high:bigint>>")
    return out.select(
        F.col("doc").alias(id_col), "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("removed", F.lit(0)))
        .cast("long").alias("n_removed"),
        F.when(whole, F.lit(1)).otherwise(F.coalesce(F.size("cut"), F.lit(0)))
        .cast("long").alias("n_spans"),
        F.when(whole, nothing).otherwise(F.coalesce("kept", "digest")).alias("kept_sha256"),
        F.when(whole, full).otherwise(F.coalesce("cut", none)).alias("spans"))


def _cut(texts: DataFrame) -> DataFrame:
    """Merge each text's ranges and digest what remains."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            removed, kept, cuts = [], [], []
            for k, ranges in enumerate(batch.column(2)):
                own, merged = data[offsets[k]:offsets[k + 1]], []
                for r in ranges.as_py():
                    if merged and r["low"] <= merged[-1]["high"]:
                        merged[-1]["high"] = max(merged[-1]["high"], r["high"])
                    else:
                        merged.append(r)
                digest, at = hashlib.sha256(), 0
                for r in merged:
                    digest.update(own[at:r["low"]])
                    at = r["high"]
                digest.update(own[at:])
                removed.append(sum(r["high"] - r["low"] for r in merged))
                kept.append(digest.hexdigest())
                cuts.append(merged)
            kind = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(removed, pa.int64()), pa.array(kept, pa.string()),
                 pa.array(cuts, kind)], ["doc", "removed", "kept", "cut"])

    return texts.select("doc", "text", "ranges").mapInArrow(
        run, "doc long, removed long, kept string, cut array<struct<low:bigint,high:bigint>>")
