"""Join building blocks.

Join algorithms are left to Spark: sort-merge by default, and a broadcast
join where the planner's size estimate or adaptive execution's run-time
measurement proves one side small (``spark.sql.autoBroadcastJoinThreshold``).
The only explicit broadcast here is of a result cut to ``k`` rows, whose size
is bounded by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JoinKey = str | Sequence[str] | Column


def join_inner(left: DataFrame, right: DataFrame, on: JoinKey) -> DataFrame:
    """Inner equi-join; NULL keys never match."""
    return left.join(right, on, "inner")


def join_left(left: DataFrame, right: DataFrame, on: JoinKey) -> DataFrame:
    """Left outer join: unmatched left rows kept, padded with NULL."""
    return left.join(right, on, "left")


def join_anti(left: DataFrame, right: DataFrame, on: JoinKey) -> DataFrame:
    """Left rows with no match on the right (NOT EXISTS).

    Planned as a left anti join, which Spark does not derive from the
    equivalent left join plus NULL test.
    """
    return left.join(right, on, "left_anti")


def join_semi(left: DataFrame, right: DataFrame, on: JoinKey) -> DataFrame:
    """Left rows with at least one match on the right (EXISTS); never multiplies rows."""
    return left.join(right, on, "left_semi")


def join_chain(fact: DataFrame, *steps: tuple[DataFrame, JoinKey]) -> DataFrame:
    """Follow keys from a fact table through bridges and dimensions.

    Each step is ``(table, key)``; the table is inner-joined by name on the
    key, so key columns are not repeated.  Bridges multiply rows.  Put the
    most selective steps first.
    """
    out = fact
    for table, key in steps:
        out = out.join(table, key, "inner")
    return out


def join_lookup(result: DataFrame, dim: DataFrame, key: str, *labels: str,
                bounded: bool = False) -> DataFrame:
    """Add display columns to an aggregated or cut result.

    Rows whose key is missing from ``dim`` drop out.  With ``bounded=True``
    the result is known to hold a fixed number of rows (a top-k cut), and is
    broadcast so the dimension is scanned once without a shuffle.
    """
    side = F.broadcast(result) if bounded else result
    return side.join(dim.select(key, *labels), key, "inner")


def join_fanout_sum(facts: DataFrame, members: DataFrame, on: str, by: str,
                    value: str, name: str = "total") -> DataFrame:
    """Sum ``value`` over a many-to-many join without building the join.

    The literal form joins every fact row of a key to every member row of the
    same key and sums ``value`` once per pair.  That equals
    ``Σ_key sum(value of key) × count(members of key, by)``: facts are summed
    per key and members counted per (key, by) before the join, so the join
    sees one row per key on one side and one per (key, by) on the other.
    Rows are ``(by, name)``.
    """
    paid = facts.groupBy(on).agg(F.sum(value).alias("_paid"))
    counts = members.groupBy(on, by).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.join(paid, on, "inner")
            .groupBy(by).agg(F.sum(F.col("_paid") * F.col("_n")).alias(name)))
