"""The nightly load: each night's rental and payment rows into the analysts' tables.

Below the folder of the load lie four tables.  ``rentals`` holds the current
row of every rental in blocks of consecutive ids, so a night rewrites only
the blocks it touches.  ``payments`` and ``rejected`` only grow.  ``waiting``
holds the payments whose rental has not arrived.  A list of their files,
written last, makes a load visible in all tables at once: a load that stopped
half way left nothing behind, and the next one starts from the same state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcount.functions.time import utc_day
from reelcount.operators.current import distinct_payments
from reelcount.schemas import table_schema
from reelcount.sources.tables import Tables
from reelcount.sources.versioned import latest_version, new_attempt, read_version, write_version

#: Rental ids per folder of stored rentals.
IDS_PER_BLOCK = 1_000_000
_COUNTS = ["rentals_new", "rentals_changed", "payments_loaded", "payments_released", "payments_rejected"]


def _with(table: str, *more: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([*table_schema(table).fields, *[T.StructField(*m) for m in more]])


SCHEMAS = {
    "rentals": _with("rental", ("first_day", T.DateType())),
    "payments": _with("payment", ("arrived", T.DateType()), ("load_day", T.DateType())),
    "waiting": _with("payment", ("arrived", T.DateType())),
    "rejected": _with("payment", ("arrived", T.DateType()), ("reason", T.StringType())),
    "report": T.StructType([T.StructField("load_day", T.DateType()),
                            *[T.StructField(c, T.LongType()) for c in [*_COUNTS, "payments_waiting"]]]),
}
_FILES = T.StructType([T.StructField("name", T.StringType()), T.StructField("block", T.LongType()),
                       T.StructField("path", T.StringType()), T.StructField("through", T.DateType())])
_file = Row(*_FILES.names)


def _files(spark: SparkSession, root: str) -> list:
    return read_version(spark, f"{root}/loads", _FILES).collect()


def _read(spark: SparkSession, files: list, name: str, blocks: set[int] | None = None) -> DataFrame:
    paths = [f.path for f in files if f.name == name and (blocks is None or f.block in blocks)]
    if not paths:
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(*paths)


def read_nightly(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the tables ``rentals``, ``payments``, ``waiting``, ``rejected`` and ``report``."""
    return _read(spark, _files(spark, root), name)


def _block() -> F.Column:
    return F.floor(F.col("rental_id") / IDS_PER_BLOCK).cast("long")


def _blocks_of(rows: DataFrame) -> set[int]:
    return {r[0] for r in rows.select(_block()).distinct().collect() if r[0] is not None}


def _day_counts(rentals: DataFrame, loaded: DataFrame, waiting: DataFrame, rejected: DataFrame,
                first: DataFrame) -> DataFrame:
    """What each day brought; days before this load appear where waiting payments came from them."""
    one = F.lit(1)

    def counted(df: DataFrame, day: str, **counts: F.Column) -> DataFrame:
        zero = F.lit(0).cast("long")
        return df.groupBy(F.col(day).alias("load_day")).agg(
            *[F.sum(counts[c]).alias(c) if c in counts else zero.alias(c) for c in [*_COUNTS, "_held"]])

    arrivals = rentals.select("rental_id", "arrived").distinct().join(first, "rental_id")
    is_new = (F.col("arrived") == F.col("first_day")).cast("long")
    parts = [counted(arrivals, "arrived", rentals_new=is_new, rentals_changed=1 - is_new),
             counted(loaded, "load_day", payments_loaded=one, _held=-one,
                     payments_released=(F.col("load_day") > F.col("arrived")).cast("long")),
             counted(loaded.select("arrived").unionByName(waiting.select("arrived")), "arrived", _held=one),
             counted(rejected, "arrived", payments_rejected=one)]
    days = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    daily = days.groupBy("load_day").agg(*[F.sum(c).alias(c) for c in [*_COUNTS, "_held"]])
    # One row per calendar day, so a single ordered window is small at any size.
    so_far = F.sum("_held").over(Window.orderBy("load_day"))
    return daily.select("load_day", *_COUNTS, so_far.alias("payments_waiting"))


def load_nights(spark: SparkSession, rentals: DataFrame, payments: DataFrame, root: str,
                through: dt.date) -> int:
    """Load every day up to ``through`` that no earlier load has covered.

    A rental row arrives on the UTC day of its ``last_update``, a payment on that
    of its ``payment_date``.  Days loaded before are skipped, so loading them
    again adds nothing, and several days at once give the same tables as one by
    one.  A payment without amount, customer or rental id is rejected; one whose
    rental has not arrived waits for it.  Returns the number of loads so far.
    """
    version, files = latest_version(spark, f"{root}/loads"), _files(spark, root)
    done = max((f.through for f in files), default=None)
    if done and through <= done:
        return version

    def is_new(day: F.Column) -> F.Column:
        return day > F.lit(done) if done else F.lit(True)

    def tonight(at: str) -> F.Column:
        return is_new(utc_day(at)) & (utc_day(at) <= F.lit(through))

    fresh = rentals.where(tonight("last_update")).withColumn("arrived", utc_day("last_update"))
    touched = _blocks_of(fresh)
    known = _read(spark, files, "rentals", touched)
    columns = [c for c in table_schema("rental").names if c not in ("rental_id", "last_update")]
    current = (known.unionByName(fresh.withColumnRenamed("arrived", "first_day")).groupBy("rental_id").agg(
        *[F.max_by(c, "last_update").alias(c) for c in columns], F.max("last_update").alias("last_update"),
        F.min("first_day").alias("first_day")).withColumn("block", _block()))
    path = {name: new_attempt(f"{root}/{name}", version + 1) for name in SCHEMAS}
    current.write.partitionBy("block").parquet(path["rentals"])
    kept = [f for f in files if f.name not in ("rentals", "waiting")
            or f.name == "rentals" and f.block not in touched]
    now = kept + [_file("rentals", b, f"{path['rentals']}/block={b}", through) for b in sorted(touched)]

    paid = distinct_payments(payments.where(tonight("payment_date"))).withColumn(
        "arrived", utc_day("payment_date"))
    reason = F.coalesce(*[F.when(F.col(c).isNull(), f"no_{c}") for c in ("amount", "customer_id", "rental_id")])
    checked = paid.withColumn("reason", reason)
    checked.where("reason is not null").write.parquet(path["rejected"])
    pool = checked.where("reason is null").drop("reason").unionByName(_read(spark, files, "waiting"))
    first = _read(spark, now, "rentals", _blocks_of(pool)).select("rental_id", "first_day")
    placed = pool.join(first, "rental_id", "left").withColumn(
        "load_day", F.when(F.col("first_day").isNotNull(), F.greatest("arrived", "first_day")))
    placed.where("load_day is not null").select(*SCHEMAS["payments"].names).write.parquet(path["payments"])
    placed.where("load_day is null").select(*SCHEMAS["waiting"].names).write.parquet(path["waiting"])

    written = {n: spark.read.schema(SCHEMAS[n]).parquet(path[n]) for n in ("payments", "waiting", "rejected")}
    report = _day_counts(fresh, written["payments"], written["waiting"], written["rejected"],
                         _read(spark, now, "rentals", touched).select("rental_id", "first_day"))
    report.where(is_new(F.col("load_day"))).coalesce(1).write.parquet(path["report"])
    now += [_file(n, None, path[n], through) for n in ("payments", "waiting", "rejected", "report")]
    write_version(spark.createDataFrame(now, _FILES).coalesce(1), f"{root}/loads", version + 1)
    return version + 1


def nightly_extract_load(spark: SparkSession, t: Tables, root: str,
                         nights: tuple[str, ...] = ("2024-12-31", "2025-10-31")) -> DataFrame:
    """Load the extract up to each of ``nights``, then the rest; one row per day on which rows arrived."""
    arrived = t.rental.select(utc_day("last_update").alias("day")).unionByName(
        t.payment.select(utc_day("payment_date").alias("day")))
    last = arrived.agg(F.max("day")).head()[0]
    for night in [*map(dt.date.fromisoformat, nights), *([last] if last else [])]:
        load_nights(spark, t.rental, t.payment, root, night)
    return read_nightly(spark, root, "report")


NIGHTLY_LOADS_SQL = """
WITH r AS (SELECT DISTINCT rental_id, CAST(timezone('UTC', last_update) AS DATE) AS d FROM rental),
f AS (SELECT rental_id, min(d) AS first_day FROM r GROUP BY ALL),
p AS (SELECT x.*, CAST(timezone('UTC', payment_date) AS DATE) AS d,
             amount IS NULL OR customer_id IS NULL OR x.rental_id IS NULL AS bad
      FROM (SELECT DISTINCT * FROM payment) x),
l AS (SELECT p.d, greatest(p.d, f.first_day) AS load_day, f.first_day IS NOT NULL AS known
      FROM p LEFT JOIN f USING (rental_id) WHERE NOT bad),
days AS (SELECT d FROM r UNION SELECT d FROM p)
SELECT d AS load_day,
  (SELECT count(*) FROM f WHERE first_day = days.d) AS rentals_new,
  (SELECT count(*) FROM r JOIN f USING (rental_id) WHERE r.d = days.d AND first_day < r.d) AS rentals_changed,
  (SELECT count(*) FROM l WHERE known AND load_day = days.d) AS payments_loaded,
  (SELECT count(*) FROM l WHERE known AND load_day = days.d AND l.d < load_day) AS payments_released,
  (SELECT count(*) FROM p WHERE bad AND p.d = days.d) AS payments_rejected,
  (SELECT count(*) FROM l WHERE l.d <= days.d AND NOT (known AND load_day <= days.d)) AS payments_waiting
FROM days
"""
