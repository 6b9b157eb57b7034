"""Per-key ordered operations that stay balanced when one key is huge.

A window ``partitionBy(customer_id).orderBy(rental_date)`` sends all of one
customer's rows to one task; the shared walk-in account holds a tenth of all
rentals, and any key may hold a third.  These operators split each key's
rows into time buckets, run the window per (key, bucket), and carry the one
value each bucket needs from earlier buckets through a per-(key, bucket)
summary.  The summary has at most one row per bucket, so the only
per-key-wide window runs over a few hundred rows, whatever the key's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def _bucket(ts: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def with_previous(df: DataFrame, key: str, ts: str, tiebreak: str, cols: Sequence[str],
                  prefix: str = "prev_", bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``prefix + c`` holding column ``c`` of the previous row of the same key.

    Rows are ordered by ``(ts, tiebreak)``, which must be unique per key and
    ``ts`` never NULL.  The first row of a key gets NULLs.
    """
    order = [ts, tiebreak, *[c for c in cols if c not in (ts, tiebreak)]]
    row = F.struct(*[F.col(c) for c in order])
    data = df.withColumn("_b", _bucket(ts, bucket_seconds))
    local = data.withColumn(
        "_prev", F.lag(row).over(Window.partitionBy(key, "_b").orderBy(ts, tiebreak)))
    last = data.groupBy(key, "_b").agg(F.max(row).alias("_last"))
    carry = last.select(
        key, "_b", F.lag("_last").over(Window.partitionBy(key).orderBy("_b")).alias("_carry"))
    joined = local.join(carry, [key, "_b"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.select(*df.columns, *[prev[c].alias(prefix + c) for c in cols])


def running_max(df: DataFrame, key: str, ts: str, tiebreak: str, value: str, name: str,
                bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``name``: the greatest non-NULL ``value`` over the key's rows up to this one.

    Rows are ordered by ``(ts, tiebreak)``.
    """
    data = df.withColumn("_b", _bucket(ts, bucket_seconds))
    upto = Window.partitionBy(key, "_b").orderBy(ts, tiebreak).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = data.withColumn("_local", F.max(value).over(upto))
    per_bucket = data.groupBy(key, "_b").agg(F.max(value).alias("_m"))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(key, "_b", F.max("_m").over(before).alias("_carry"))
    joined = local.join(carry, [key, "_b"], "left")
    return joined.select(*df.columns, F.greatest("_local", "_carry").alias(name))


def running_sum(df: DataFrame, keys: Sequence[str], ts: str, value: str, name: str,
                bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the keys' rows up to this one.

    ``ts`` must be unique per key; neither it nor the keys may be NULL.
    """
    data = df.withColumn("_b", _bucket(ts, bucket_seconds))
    upto = Window.partitionBy(*keys, "_b").orderBy(ts).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (data.groupBy(*keys, "_b").agg(F.sum(value).alias("_s"))
             .select(*keys, "_b", F.sum("_s").over(before).alias("_carry")))
    joined = data.withColumn("_local", F.sum(value).over(upto)).join(carry, [*keys, "_b"])
    return joined.select(*df.columns, (F.col("_local") + F.coalesce(
        F.col("_carry"), F.lit(0))).alias(name))


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
               bucket_seconds: int = 30 * DAY_SECONDS) -> DataFrame:
    """Every left row with the latest right row of its key that is not later than it.

    Both sides are put in one sequence per key, in which each left row takes
    the last right row before it, so no pairs of rows are built.  A right row
    of the same instant counts.  ``right_time`` must be unique per key.  Left rows
    with a NULL key or without an earlier right row get NULLs.
    """
    taken = [c for c in right.columns if c != key]
    found = F.struct(right_time, *[c for c in taken if c != right_time])
    row = F.struct(*left.columns)
    both = (right.select(key, F.col(right_time).alias("_at"), F.lit(0).alias("_side"),
                         found.alias("_found"))
            .unionByName(left.where(F.col(key).isNotNull()).select(
                key, F.col(left_time).alias("_at"), F.lit(1).alias("_side"), row.alias("_row")),
                allowMissingColumns=True).where(F.col(key).isNotNull()))
    matched = running_max(both, key, "_at", "_side", "_found", "_latest", bucket_seconds).where(
        "_side = 1").select("_row.*", *[F.col(f"_latest.{c}").alias(c) for c in taken])
    return matched.unionByName(left.where(F.col(key).isNull()), allowMissingColumns=True)
