"""Erasing the personal data of customers who asked for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcount.functions.flags import flag_is
from reelcount.sources.files import commit_folder
from reelcount.sources.tables import Tables

PERSONAL = ("first_name", "last_name", "email", "address_id")


def erase_customers(spark: SparkSession, t: Tables, path: str, customers: DataFrame | None = None) -> DataFrame:
    """Write ``patron`` and ``address`` without the data of ``customers`` below ``path``.

    ``customers`` holds a ``customer_id`` column; by default all closed accounts
    are erased.  An erased account keeps its id, so rentals and payments still
    count, but loses name, email and address.  An address goes with the last
    account or staff member that names it.

    The tables read are left as they are, and ``path`` appears once both new ones
    are complete.  A run that stopped is simply run again: it still finds which
    addresses the erased accounts named.  Returns what was erased, as
    ``table_name`` and ``row_id``.
    """
    if customers is None:
        customers = t.patron.where(flag_is("activebool", False))
    asked = customers.select("customer_id").distinct().withColumn("_erased", F.lit(True))

    def write(staging: str) -> None:
        marked = t.patron.join(asked, "customer_id", "left")
        gone = marked.where("_erased")
        named = marked.where("_erased is null").select("address_id").unionByName(t.staff.select("address_id"))
        lonely = gone.select("address_id").distinct().join(named, "address_id", "left_anti")
        removed = t.address.select("address_id").join(lonely, "address_id", "left_semi")
        (gone.select(F.lit("patron").alias("table_name"), F.col("customer_id").alias("row_id"))
         .unionByName(removed.select(F.lit("address").alias("table_name"), F.col("address_id").alias("row_id")))
         .write.parquet(f"{staging}/erased"))
        marked.select(*[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c)
                        for c in t.patron.columns]).write.parquet(f"{staging}/patron.parquet")
        t.address.join(lonely, "address_id", "left_anti").select(*t.address.columns).write.parquet(
            f"{staging}/address.parquet")

    commit_folder(spark, write, path)
    return spark.read.parquet(f"{path}/erased")


ERASED_ROWS_SQL = """
WITH gone AS (SELECT * FROM patron WHERE activebool = false),
kept AS (SELECT address_id FROM patron WHERE activebool IS DISTINCT FROM false UNION ALL SELECT address_id FROM staff)
SELECT 'patron' AS table_name, customer_id AS row_id FROM gone
UNION ALL
SELECT 'address', address_id FROM address a
WHERE EXISTS (SELECT 1 FROM gone g WHERE g.address_id = a.address_id)
  AND NOT EXISTS (SELECT 1 FROM kept k WHERE k.address_id = a.address_id)
"""
