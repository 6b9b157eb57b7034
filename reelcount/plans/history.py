"""Rentals as they were recorded at any time.

The change feed holds every version of a rental.  The history gives each
version the span in which it was the current one, so that a past report can
be computed again and a payment judged by what was known when it was taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcount.functions.time import month_string, utc_timestamp
from reelcount.operators.current import distinct_payments
from reelcount.operators.sequence import as_of_join
from reelcount.schemas import table_schema
from reelcount.sources.tables import Tables
from reelcount.sources.versioned import latest_version, new_attempt, read_version, write_version

_STORED = ["rental_date", "inventory_id", "customer_id", "return_date", "staff_id"]
HISTORY_SCHEMA = T.StructType([
    T.StructField("rental_id", T.LongType()), T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
    *[T.StructField(c, table_schema("rental")[c].dataType) for c in _STORED]])
#: Rental ids per folder of a stored history.
IDS_PER_BLOCK = 1_000_000
_BLOCKS = T.StructType([T.StructField("block", T.LongType()), T.StructField("path", T.StringType())])


def _with_spans(versions: DataFrame) -> DataFrame:
    """Versions (``valid_from``) closed where the next one of the same rental starts."""
    single = versions.dropDuplicates(["rental_id", "valid_from"])
    following = Window.partitionBy("rental_id").orderBy("valid_from")
    return single.select("rental_id", "valid_from",
                         F.lead("valid_from").over(following).alias("valid_to"), *_STORED)


def rental_history_intervals(t: Tables) -> DataFrame:
    """Each version of each rental with the span in which it was the current one."""
    return _with_spans(t.rental.withColumnRenamed("last_update", "valid_from"))


def _blocks(spark: SparkSession, root: str, version: int) -> dict[int, str]:
    """The folder of each block of rental ids, as of a version of the history."""
    return {r.block: r.path for r in read_version(spark, f"{root}/blocks", _BLOCKS, version).collect()}


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The history stored under ``root``; empty if nothing was loaded yet."""
    paths = _blocks(spark, root, latest_version(spark, f"{root}/blocks")).values()
    if not paths:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(*sorted(paths))


def load_history(spark: SparkSession, changes: DataFrame, root: str) -> int:
    """Add change rows of ``rental`` to the history stored under ``root``.

    A new version closes the open span of its rental, or splits a closed one
    if it comes late.  Rows loaded before change nothing, so any split and
    order of the feed gives the same history.  Rentals are kept in blocks of
    consecutive ids: a load rewrites the blocks it touches, and a list of
    blocks written last makes all of them visible at once.  Returns the version.
    """
    version = latest_version(spark, f"{root}/blocks")
    where = _blocks(spark, root, version)
    block = F.floor(F.col("rental_id") / IDS_PER_BLOCK).cast("long")
    touched = sorted(r[0] for r in changes.select(block).distinct().collect())
    if not touched:
        return version
    fresh = changes.withColumnRenamed("last_update", "valid_from").select(
        "rental_id", "valid_from", *_STORED)
    known = [where[b] for b in touched if b in where]
    if known:
        fresh = fresh.unionByName(spark.read.schema(HISTORY_SCHEMA).parquet(*known).drop("valid_to"))
    data = new_attempt(f"{root}/data", version + 1)
    (_with_spans(fresh).withColumn("block", block).sortWithinPartitions("block", "rental_id")
     .write.partitionBy("block").parquet(data))
    where.update({b: f"{data}/block={b}" for b in touched})
    write_version(spark.createDataFrame(sorted(where.items()), _BLOCKS).coalesce(1),
                  f"{root}/blocks", version + 1)
    return version + 1


def rental_history_table(spark: SparkSession, t: Tables, root: str,
                         first_load: str = "2025-07-01 00:00:00") -> DataFrame:
    """The history written under ``root``: what arrived before a day, then the rest."""
    late = F.col("last_update") >= utc_timestamp(first_load)
    for changes in (t.rental.where(~late), t.rental.where(late)):
        load_history(spark, changes, root)
    return read_history(spark, root)


def payments_with_rental_version(t: Tables) -> DataFrame:
    """Each payment with its rental as it was recorded when the payment was taken."""
    payments = distinct_payments(t.payment).select("payment_id", "rental_id", "amount", "payment_date")
    versions = t.rental.dropDuplicates(["rental_id", "last_update"]).select(
        "rental_id", F.col("last_update").alias("version_from"), "inventory_id", "return_date")
    return as_of_join(payments, versions, "rental_id", "payment_date", "version_from")


def monthly_rentals_as_reported(t: Tables, first: str = "2024-02", last: str = "2026-03") -> DataFrame:
    """Each store's rentals and returns per month as the report of every month's start showed them.

    A report knows the versions recorded before it.  Each version therefore
    enters with the first report after its start and leaves with the first one
    after its successor's.  These steps are summed per store, month and report
    before they are carried forward, so no version is repeated per report.
    """
    reports = F.sequence(*[utc_timestamp(f"{m}-01 00:00:00") for m in (first, last)],
                         F.expr("interval 1 month"))

    def first_after(at: str) -> F.Column:
        # The month after an instant's own starts with the first report that knows of it.
        following = F.add_months(F.trunc(at, "month"), 1).cast("timestamp")
        return F.greatest(following, utc_timestamp(f"{first}-01 00:00:00"))

    steps = F.array(F.struct(first_after("valid_from").alias("at"), F.lit(1).alias("sign")),
                    F.struct(F.when(F.col("valid_to").isNotNull(), first_after("valid_to")).alias("at"),
                             F.lit(-1).alias("sign")))
    stores = t.inventory.select("inventory_id", "store_id")
    changes = (rental_history_intervals(t).join(stores, "inventory_id")
               .select("store_id", month_string("rental_date").alias("rental_month"),
                       F.col("return_date").isNotNull().cast("long").alias("_back"), F.inline(steps))
               .where("at is not null").groupBy("store_id", "rental_month", "at")
               .agg(F.sum("sign").alias("n"), F.sum(F.col("sign") * F.col("_back")).alias("back")))
    return (changes.select("*", F.explode(F.filter(reports, lambda r: r >= F.col("at"))).alias("reported_at"))
            .groupBy("reported_at", "store_id", "rental_month")
            .agg(F.sum("n").alias("rentals"), F.sum("back").alias("returned")).where("rentals > 0"))


RENTAL_HISTORY_INTERVALS_SQL = """
SELECT rental_id, last_update AS valid_from,
       lead(last_update) OVER (PARTITION BY rental_id ORDER BY last_update) AS valid_to,
       rental_date, inventory_id, customer_id, return_date, staff_id
FROM (SELECT DISTINCT * FROM rental)
"""

PAYMENTS_WITH_RENTAL_VERSION_SQL = """
SELECT p.payment_id, p.rental_id, p.amount, p.payment_date, r.last_update AS version_from,
       r.inventory_id, r.return_date
FROM (SELECT DISTINCT * FROM payment) p
LEFT JOIN (SELECT DISTINCT * FROM rental) r
  ON r.rental_id = p.rental_id AND r.last_update = (
    SELECT max(v.last_update) FROM rental v
    WHERE v.rental_id = p.rental_id AND v.last_update <= p.payment_date)
"""

MONTHLY_RENTALS_AS_REPORTED_SQL = """
WITH reports AS (SELECT unnest(generate_series(TIMESTAMPTZ '2024-02-01 00:00:00+00',
                                               TIMESTAMPTZ '2026-03-01 00:00:00+00', INTERVAL 1 MONTH)) AS reported_at),
known AS (SELECT reported_at, r.* FROM reports JOIN rental r ON r.last_update < reported_at
          QUALIFY row_number() OVER (PARTITION BY reported_at, rental_id ORDER BY last_update DESC) = 1)
SELECT reported_at, i.store_id, strftime(timezone('UTC', rental_date), '%Y-%m') AS rental_month,
       count(*) AS rentals, count(return_date) AS returned
FROM known JOIN inventory i USING (inventory_id) GROUP BY ALL
"""
