"""Exact order statistics per key without collecting a group into one task.

``percentile`` in Spark keeps every distinct value of a group in one
aggregation buffer, and a sorted window over a group puts the whole group in
one task.  Here the values of each key are first counted per coarse bin;
cumulative counts over the bins (a few thousand per key) locate the bin that
holds each wanted rank, and only the values of those bins are counted and
ranked exactly.  Values must be integers (whole seconds here).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_at_ranks(df: DataFrame, key: str, value: str, ranks: DataFrame,
                   bin_width: int = 3600) -> DataFrame:
    """The ``value`` at given 1-based ascending ranks within each key.

    ``ranks`` holds ``(key, _rank)`` rows.  Returns ``(key, _rank, _value)``.
    NULL values take no part.
    """
    data = df.select(key, value).where(F.col(value).isNotNull()).withColumn(
        "_bin", F.floor(F.col(value) / F.lit(bin_width)).cast("bigint"))
    bins = data.groupBy(key, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(key).orderBy("_bin").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    bins = bins.withColumn("_hi", F.sum("_c").over(upto))
    hit = (bins.join(ranks, key)
           .where((F.col("_rank") > F.col("_hi") - F.col("_c")) & (F.col("_rank") <= F.col("_hi")))
           .select(key, "_bin", "_rank", (F.col("_hi") - F.col("_c")).alias("_before")))
    in_bins = (data.join(hit.select(key, "_bin").distinct(), [key, "_bin"], "left_semi")
               .groupBy(key, "_bin", value).agg(F.count(F.lit(1)).alias("_c")))
    within = Window.partitionBy(key, "_bin").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    in_bins = in_bins.withColumn("_upto", F.sum("_c").over(within))
    return (in_bins.join(hit, [key, "_bin"])
            .where((F.col("_rank") > F.col("_before") + F.col("_upto") - F.col("_c"))
                   & (F.col("_rank") <= F.col("_before") + F.col("_upto")))
            .select(key, "_rank", F.col(value).alias("_value")))


def exact_median(df: DataFrame, key: str, value: str, bin_width: int = 3600) -> DataFrame:
    """Per key: ``n`` (non-NULL values) and ``median`` (mean of the two middle
    values when ``n`` is even)."""
    counts = df.where(F.col(value).isNotNull()).groupBy(key).agg(F.count(value).alias("n"))
    ranks = (counts.select(key, ((F.col("n") + 1) / 2).cast("bigint").alias("_rank"))
             .unionByName(counts.select(key, (F.col("n") / 2 + 1).cast("bigint").alias("_rank")))
             .distinct())
    picked = value_at_ranks(df, key, value, ranks, bin_width)
    lo = counts.select(key, "n", ((F.col("n") + 1) / 2).cast("bigint").alias("k_lo"),
                       (F.col("n") / 2 + 1).cast("bigint").alias("k_hi"))
    return (lo.join(picked.select(key, F.col("_rank").alias("k_lo"), F.col("_value").alias("v_lo")),
                    [key, "k_lo"])
            .join(picked.select(key, F.col("_rank").alias("k_hi"), F.col("_value").alias("v_hi")),
                  [key, "k_hi"])
            .select(key, "n", ((F.col("v_lo") + F.col("v_hi")) / F.lit(2.0)).alias("median")))
