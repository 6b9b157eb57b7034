"""Mixing sources to target weights with a low-discrepancy schedule.

Every source is a stream of words: its documents in a shuffled (hashed)
order, laid end to end and read again from the start when it runs out.  The
stream is cut into blocks of equal size.  Which source gives the next block is
decided by a golden-ratio sequence: point ``t`` is the fractional part of
``t`` times the golden ratio, and the source is the one whose share of the
cumulative weights covers the point.  So every stretch of the mix, short or
long, holds all sources near their shares.  The k-th slot of a source takes
its k-th block, and what no slot takes is not in the mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcount.llm.tables import hash_range, running_total, stored
from reelcount.llm.words import slices, text_bytes, word_spans

GOLDEN = 0.6180339887498949


def word_counts(docs: DataFrame, text_col: str, name: str) -> DataFrame:
    """All columns but the text, with the text's number of words (NULL: 0)."""
    kept = [f for f in docs.schema.fields if f.name != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last = batch.num_columns - 1
            data, offsets = text_bytes(batch.column(last))
            counts = np.zeros(batch.num_rows, np.int64)
            for i, j in slices(offsets):
                at = offsets[i:j + 1] - offsets[i]
                starts, _ = word_spans(data[offsets[i]:offsets[j]], at)
                counts[i:j] = np.diff(np.searchsorted(starts, at))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in range(last)), pa.array(counts)],
                [*batch.schema.names[:last], name])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.select(*[f"`{f.name}`" for f in kept], text_col).mapInArrow(
        run, f"{fields}, {name} long")


def shared_targets(sizes: list[int], weights: list[float], most_passes: float) -> list[float]:
    """Share the sum of ``sizes`` by weight, no target above ``most_passes`` times its size.

    What a full source cannot take is shared among the others by weight,
    until no target is above its bound.
    """
    targets, full = [0.0] * len(sizes), set()
    while True:
        left = sum(sizes) - sum(most_passes * sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        for i, w in enumerate(weights):
            targets[i] = float(most_passes * sizes[i]) if i in full else left * w / weight
        over = {i for i, t in enumerate(targets) if i not in full and t > most_passes * sizes[i]}
        if not over:
            return targets
        full |= over


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          source_col: str = "source", weights: tuple[float, ...] = (5, 2, 1),
          most_passes: float = 3, block: int = 4096, least_slots: int = 500,
          rare: float = 1e-5) -> DataFrame:
    """How many words of every document the mix takes.

    Sources in code-point order, NULL last, get the ``weights`` in turn.
    Returns one row per document: ``id_col``, ``size`` (its words),
    ``source_size``, ``target`` (words its source is to give), ``taken`` and
    ``first_block`` (place in the mix of the first block that holds part of
    the document, NULL if none does).

    The schedule decides how much a source gives: a block for each of its
    slots, which comes within a few blocks of its target.  Blocks have
    ``block`` words, or fewer so that every source is due at least
    ``least_slots`` of them.  Only sources with a share under ``rare``, which
    the sequence hits too seldom, give their target in whole words after the
    last slot.  Ids must be unique.  Empty texts are never taken.  The table
    of sources, one row each, is held by the driver.
    """
    sized = stored(word_counts(
        docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("_source"),
                    F.col(text_col).alias("text")), "text", "size"), "sizes")
    sources = sorted(((r[0], int(r[1])) for r in sized.groupBy("_source").agg(F.sum("size"))
                      .collect()), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [size for _, size in sources]
    targets = shared_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))],
                             most_passes) if sources else []
    spark, total = docs.sparkSession, sum(targets)
    often = [t for t in targets if t > 0 and t >= rare * total]
    block = max(1, min([block, *(int(t / least_slots) for t in often)]))
    drawn = _drawn(spark, targets, -(-int(total) // block))
    slots = dict(map(tuple, drawn.groupBy("_s").count().collect()))
    gives = [min(slots.get(i, 0) * block, int(most_passes * size)) if t >= rare * total else int(t)
             for i, (t, size) in enumerate(zip(targets, sizes))]
    table = spark.createDataFrame(
        [(i, name, size, target, give)
         for i, ((name, size), target, give) in enumerate(zip(sources, targets, gives))],
        "_s int, _name string, source_size long, target double, _give long")
    known = sized.join(F.broadcast(table), F.col("_source").eqNullSafe(F.col("_name")))
    streams = running_total(known.withColumn("_hash", F.xxhash64("_id", F.lit("order"))),
                            "_s", "_hash", "size", "_from", hash_range("_hash"))

    # Each pass over a source lays its documents on the next stretch of its stream.
    start = F.col("_from") + F.col("_pass") * F.col("source_size")
    stop = F.least(start + F.col("size"), F.col("_give"))
    passes = (streams.where(F.col("size") > 0)
              .select("*", F.explode(F.sequence(F.lit(0), F.lit(int(np.ceil(most_passes)))))
                      .alias("_pass"))
              .select("_id", "_s", start.alias("_start"), stop.alias("_stop"))
              .where(F.col("_start") < F.col("_stop")))
    first, last = F.floor(F.col("_start") / block), F.floor((F.col("_stop") - 1) / block)
    pieces = (passes.select("*", F.explode(F.sequence(first, last)).alias("_block"))
              .select("_id", "_s", "_block",
                      (F.least("_stop", (F.col("_block") + 1) * block)
                       - F.greatest("_start", F.col("_block") * block)).alias("_words")))

    ranked = running_total(drawn.withColumn("_one", F.lit(1)), "_s", "_slot", "_one", "_block",
                           F.floor(F.col("_slot") / F.lit(1 << 16)))
    late = F.col("_block") + F.lit(sum(slots.values()))
    placed = (pieces.join(ranked.select("_s", "_slot", F.col("_block").cast("long")),
                          ["_s", "_block"], "left").groupBy("_id")
              .agg(F.sum("_words").alias("_taken"),
                   F.min(F.coalesce(F.col("_slot"), late)).alias("first_block")))
    out = known.join(placed, "_id", "left")
    return out.select(F.col("_id").alias(id_col), "size", "source_size", "target",
                      F.coalesce("_taken", F.lit(0)).cast("long").alias("taken"), "first_block")


def _drawn(spark: SparkSession, targets: list[float], slots: int) -> DataFrame:
    """Rows ``(_slot, _s)``: the source whose share covers each slot's golden-ratio point."""
    point = F.pmod((F.col("id") + 0.5) * F.lit(GOLDEN), F.lit(1.0))
    bounds = F.array(*[F.lit(float(x)) for x in np.cumsum(targets) / max(sum(targets), 1)])
    source = F.least(F.size(F.filter(bounds, lambda b: b <= F.col("_point"))),
                     F.lit(len(targets) - 1))
    return spark.range(slots).withColumn("_point", point).select(
        F.col("id").alias("_slot"), source.alias("_s"))
