"""Ranking, top-k and sorting.

Ranks are competition ranks (``rank()``): ties share a rank and the next
rank skips.  A filter ``rank <= n`` with a literal bound lets Spark insert a
``WindowGroupLimit`` that keeps only each partition's leading rows before the
shuffle, so a global ranking moves at most a few rows per partition to the
single task that ranks them.

``top_k`` cuts ties at the boundary; callers pass tie-breakers so the cut is
deterministic.  It plans as ``TakeOrderedAndProject``: every partition keeps
its own best ``k`` rows and only those are merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc(measure: str | Column) -> Column:
    return (F.col(measure) if isinstance(measure, str) else measure).desc()


def rank_global(df: DataFrame, measure: str, n: int = 3, rank_col: str = "rnk",
                keep_rank: bool = True) -> DataFrame:
    """Rows of rank ≤ n by ``measure`` descending over the whole frame, ties kept."""
    ranked = df.withColumn(rank_col, F.rank().over(Window.orderBy(_desc(measure))))
    out = ranked.where(F.col(rank_col) <= n)
    return out if keep_rank else out.drop(rank_col)


def rank_per_group(df: DataFrame, keys: str | Sequence[str], measure: str, n: int = 1,
                   rank_col: str = "rnk", keep_rank: bool = True) -> DataFrame:
    """Rows of rank ≤ n by ``measure`` descending within each group, ties kept."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    window = Window.partitionBy(*keys).orderBy(_desc(measure))
    out = df.withColumn(rank_col, F.rank().over(window)).where(F.col(rank_col) <= n)
    return out if keep_rank else out.drop(rank_col)


def top_k(df: DataFrame, measure: str, k: int,
          tie_breakers: Sequence[str | Column] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (NULL lowest), ties cut."""
    order = [F.col(measure).desc_nulls_last()]
    order += [F.col(c).asc() if isinstance(c, str) else c for c in tie_breakers]
    return df.orderBy(*order).limit(k)


def sort_single_key(df: DataFrame, col: str, ascending: bool = True) -> DataFrame:
    """Global sort on one column; NULL first ascending, last descending."""
    return df.orderBy(F.col(col).asc() if ascending else F.col(col).desc())


def sort_multi_key(df: DataFrame, *cols: str) -> DataFrame:
    """Global ascending sort on several columns."""
    return df.orderBy(*cols)


def rank_all(df: DataFrame, measure: str, rank_col: str = "rnk", ascending: bool = False,
             parts: int = 64) -> DataFrame:
    """Competition rank of every row over the whole frame, ties sharing a rank.

    A plain ``rank().over(Window.orderBy(...))`` ranks every row in a single
    task.  Here rows are counted per distinct value first, and the values are
    cut into about ``parts`` ranges at approximate quantiles.  The bounds are
    read once and enter the plan as constants, so the ranges are the same
    wherever they are used; how well they balance affects speed only.  A
    value's rank is the number of rows in earlier ranges and before it in its
    own range, plus one.  The measure must be a number; NULLs rank last.
    """
    counts = df.groupBy(F.col(measure).alias("_v")).agg(F.count(F.lit(1)).alias("_rows"))
    size = F.col("_v").cast("double") * (1 if ascending else -1)
    cuts = [i / parts for i in range(1, parts)]
    bounds = sorted(set(counts.agg(F.percentile_approx(size, cuts)).first()[0] or []))
    part = F.lit(0)
    if bounds:
        part = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < size))
    counts = counts.withColumn("_part", F.when(F.col("_v").isNull(), F.lit(len(bounds) + 1))
                               .otherwise(part))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.groupBy("_part").agg(F.sum("_rows").alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(earlier.orderBy("_part")), F.lit(0)).alias("_before"))
    order = F.col("_v").asc() if ascending else F.col("_v").desc()
    inside = F.sum("_rows").over(earlier.partitionBy("_part").orderBy(order))
    ranks = counts.withColumn("_inside", F.coalesce(inside, F.lit(0))).join(sums, "_part").select(
        "_v", (F.col("_before") + F.col("_inside") + 1).alias(rank_col))
    return df.join(ranks, F.col(measure).eqNullSafe(F.col("_v"))).select(*df.columns, rank_col)
