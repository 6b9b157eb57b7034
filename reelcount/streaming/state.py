"""State kept between micro-batches of the rental change stream.

Each stateful job keeps versioned tables (``sources.versioned``) under a
state folder.  Micro-batch ``b`` reads version ``b`` of every table and
writes version ``b + 1``.  Spark replays a batch whose commit it did not
record with the same input files, so a replay rewrites the same versions
with the same content (as a new attempt beside any earlier one; nothing is
deleted): a stopped run resumes without loss or double counting.  Batch ids are consecutive from 0 for one checkpoint, which keeps
the versions consecutive.

The current-rentals table itself is kept per rental month, and a batch
writes only the months it touches; a small manifest per version names the
folder of every month.

Counts derived from current rentals are kept as counts, not recomputed: a
batch turns each changed rental into a -1 for the keys of its old current row
and a +1 for the keys of its new one, and adds these deltas to the table.
A row arriving late therefore corrects counts emitted long before.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcount.functions.time import month_string
from reelcount.operators.current import current_rows
from reelcount.schemas import table_schema
from reelcount.sources.files import path_exists
from reelcount.sources.versioned import latest_version, new_attempt, read_version, write_version

RENTAL_SCHEMA = table_schema("rental")
RENTAL_COLUMNS = [f.name for f in RENTAL_SCHEMA.fields]


MONTH = "rental_month"
#: Beside the current rows, the files of a version tell which of them its batch changed, and what they replaced.
CHANGED, REPLACED = "_changed", "_replaced"
MERGED_SCHEMA = T.StructType([*RENTAL_SCHEMA.fields, T.StructField(CHANGED, T.BooleanType()),
                              T.StructField(REPLACED, RENTAL_SCHEMA)])


def _manifest(root: str) -> str:
    return f"{root.rstrip('/')}/manifest"


def _months(spark: SparkSession, root: str, version: int) -> dict[str, str]:
    """Month -> folder holding that month's rows, as of ``version``."""
    if version == 0:
        return {}
    rows = read_version(spark, _manifest(root), MANIFEST_SCHEMA, version).collect()
    return {r[MONTH]: r["path"] for r in rows}


MANIFEST_SCHEMA = T.StructType([T.StructField(MONTH, T.StringType()),
                                T.StructField("path", T.StringType())])


def read_current(spark: SparkSession, root: str, version: int | None = None,
                 months: list[str] | None = None) -> DataFrame:
    """The current-rentals table at ``version`` (default: latest), optionally
    only some of its months."""
    v = latest_version(spark, _manifest(root)) if version is None else version
    where = _months(spark, root, v)
    paths = [path for m, path in sorted(where.items()) if months is None or m in months]
    if not paths:
        return spark.createDataFrame([], RENTAL_SCHEMA)
    return spark.read.schema(RENTAL_SCHEMA).parquet(*paths)


def touched_months(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The months of a batch's rows and of the current rows with the same rental ids."""
    month_of = F.coalesce(month_string("rental_date"), F.lit("none"))
    # Joined by shuffling: the ids of a batch grow with what has landed, too many to send to every task.
    same = current.select("rental_id", "rental_date").join(
        batch.select("rental_id").hint("merge"), "rental_id", "left_semi")
    return same.select(month_of.alias(MONTH)).unionByName(
        batch.select(month_of.alias(MONTH))).distinct()


def advance_current(spark: SparkSession, batch: DataFrame, root: str, batch_id: int,
                    of: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of rental change rows into the current-rentals table.

    The table is kept one folder per rental month; a batch writes new
    folders for the months it touches (those of its rows and of the rows
    they replace) and then commits a manifest naming, for every month, the
    folder that holds it.  Finding the replaced rows reads two columns of the table, limited
    to the batch's range of rental ids (files are sorted by rental_id, so
    Parquet statistics skip the rest); the rest of it is neither read nor
    written.

    Writes version ``batch_id + 1``.  Returns ``(old, new)``: for every
    rental_id whose current row changed, its previous current row (absent
    for a new rental_id) and its new one.  An older row arriving after a
    newer one changes nothing.  With ``of``, rows that replace one with the
    same values in these columns are left out of both.  Both are read from the
    files just written, where each changed row keeps the row it replaced, so
    using them does not repeat the merge.
    """
    month_of = F.coalesce(month_string("rental_date"), F.lit("none"))
    where = _months(spark, root, batch_id)
    incoming = current_rows(batch.select(*RENTAL_COLUMNS), "rental_id", "last_update")
    lo, hi = batch.agg(F.min("rental_id"), F.max("rental_id")).first()
    if lo is None:
        lo, hi = 0, -1
    # Month files are sorted by rental_id, so this range reaches the Parquet
    # scan and row groups outside the batch's ids are skipped.
    in_range = read_current(spark, root, batch_id).where(
        F.col("rental_id").between(F.lit(lo), F.lit(hi)))
    touched = sorted(r[0] for r in touched_months(in_range, batch).collect())
    prev = read_current(spark, root, batch_id, [m for m in touched if m in where])
    target = batch_id + 1
    data = new_attempt(f"{root.rstrip('/')}/data", target)
    if touched:
        n, o = (F.struct(*[F.col(f"{side}.{c}") for c in RENTAL_COLUMNS]) for side in "no")
        newer = F.col("n._arrived").isNotNull() & (
            F.col("o.last_update").isNull()
            | F.coalesce(F.col("n.last_update") > F.col("o.last_update"), F.lit(False)))
        merged = (incoming.withColumn("_arrived", F.lit(True)).alias("n")
                  .join(prev.alias("o"), F.col("n.rental_id").eqNullSafe(F.col("o.rental_id")), "full")
                  .select(F.when(newer, n).otherwise(o).alias("row"), newer.alias(CHANGED),
                          F.when(newer & F.col("o.last_update").isNotNull(), o).alias(REPLACED))
                  .select("row.*", CHANGED, REPLACED))
        (merged.withColumn(MONTH, month_of).sortWithinPartitions(MONTH, "rental_id")
         .write.partitionBy(MONTH).parquet(data))
        for m in touched:
            path = f"{data}/{MONTH}={m}"
            if path_exists(spark, path):
                where[m] = path
            else:
                where.pop(m, None)
    manifest = spark.createDataFrame(sorted(where.items()), MANIFEST_SCHEMA)
    write_version(manifest.coalesce(1), _manifest(root), target)
    if not touched:
        return spark.createDataFrame([], RENTAL_SCHEMA), spark.createDataFrame([], RENTAL_SCHEMA)
    changed = spark.read.schema(MERGED_SCHEMA).parquet(data).where(CHANGED)
    if of:
        same = [F.col(c).eqNullSafe(F.col(f"{REPLACED}.{c}")) for c in of]
        changed = changed.where(F.col(REPLACED).isNull() | ~reduce(and_, same))
    return (changed.where(F.col(REPLACED).isNotNull()).select(f"{REPLACED}.*"),
            changed.select(*RENTAL_COLUMNS))


def advance_counts(spark: SparkSession, root: str, batch_id: int, key_schema: T.StructType,
                   deltas: DataFrame, count_col: str) -> None:
    """Add the ``delta`` of each row of ``deltas`` to the counts table, keyed
    by the columns of ``key_schema``; keys reaching 0 drop."""
    keys = [f.name for f in key_schema.fields]
    schema = T.StructType(key_schema.fields + [T.StructField(count_col, T.LongType())])
    prev = read_version(spark, root, schema, batch_id)
    merged = (prev.withColumnRenamed(count_col, "delta").unionByName(deltas.select(*keys, "delta"))
              .groupBy(*keys).agg(F.sum("delta").cast("bigint").alias(count_col))
              .where(F.col(count_col) != 0))
    write_version(merged, root, batch_id + 1)
