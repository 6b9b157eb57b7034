"""Loading the nightly extract: schemas, duplicates, references, merges, exports.

These jobs check and land the raw tables.  Checks that compare a child
table with its parent aggregate the child's values first, so the join sees
each distinct value once with its row count, however often it repeats.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcount.functions.time import month_string
from reelcount.operators.current import current_rentals_of, current_rows, distinct_payments
from reelcount.schemas import TABLE_NAMES, table_schema
from reelcount.sources.files import path_exists
from reelcount.sources.tables import conform_schema, fits, Tables
from reelcount.sources.versioned import latest_version, read_version, write_version

RENTAL_COLUMNS = [f.name for f in table_schema("rental").fields]
PAYMENT_COLUMNS = [f.name for f in table_schema("payment").fields]


def load_catalog(read_raw: Callable[[str], DataFrame],
                 names: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Open each table with its declared schema and count its stored rows.

    ``read_raw(name)`` returns the table as stored.  Columns are matched by
    name; a missing required column raises at once.  Columns whose stored
    type differs from the declared one are read and each value is checked
    against the declared type; any value that does not fit fails the job.
    Columns already of the declared type need no check, so a table with no
    cast is counted from file metadata alone.
    """
    counts = []
    for name in names:
        raw = read_raw(name)
        schema = table_schema(name)
        conform_schema(raw, schema)
        stored = {f.name.lower(): (f.name, f.dataType) for f in raw.schema.fields}
        checks = [(*stored[f.name.lower()], f.dataType) for f in schema.fields
                  if f.name.lower() in stored and stored[f.name.lower()][1] != f.dataType]
        bad = [F.count(F.when(F.col(f"`{src}`").isNotNull()
                              & ~fits(F.col(f"`{src}`"), kind, dtype), 1))
               for src, kind, dtype in checks]
        aggs = [F.count(F.lit(1)).alias("n")] + [b.alias(f"_bad_{i}") for i, b in enumerate(bad)]
        n = F.col("n")
        if bad:
            total = reduce(lambda a, b: a + b, [F.col(f"_bad_{i}") for i in range(len(bad))])
            n = F.when(total > 0, F.raise_error(F.lit(
                f"{name}: values that do not fit the declared column types"))).otherwise(n)
        counts.append(raw.agg(*aggs).select(F.lit(name).alias("table_name"),
                                            n.cast("bigint").alias("n")))
    return reduce(DataFrame.unionByName, counts)


def duplicate_rows_report(t: Tables) -> DataFrame:
    """Per table: stored rows, rows left after removing exact repeats
    (NULLs equal), and distinct values of the first column.

    One aggregation per table: rows are grouped by all columns (one row per
    distinct row with its multiplicity), then summed.
    """
    rows = []
    for name in (n for n in TABLE_NAMES if n in t):
        df = t[name]
        distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        rows.append(distinct.agg(
            F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
            F.countDistinct(df.columns[0]).alias("distinct_keys"),
        ).select(F.lit(name).alias("table_name"),
                 F.coalesce("rows", F.lit(0)).alias("rows"), "distinct_rows", "distinct_keys"))
    return reduce(DataFrame.unionByName, rows)


REFERENCES = (
    ("film_actor", "film_id", "film"), ("film_actor", "actor_id", "actor"),
    ("film_category", "film_id", "film"), ("film_category", "category_id", "category"),
    ("inventory", "film_id", "film"), ("inventory", "store_id", "store"),
    ("address", "city_id", "city"), ("patron", "address_id", "address"),
    ("patron", "store_id", "store"), ("rental", "inventory_id", "inventory"),
    ("rental", "customer_id", "patron"), ("payment", "rental_id", "rental"),
    ("payment", "customer_id", "patron"),
)


def referential_integrity_report(t: Tables) -> DataFrame:
    """Per reference: child rows with a NULL value and rows pointing at no parent row."""
    rows = []
    parent_keys: dict[tuple[str, str], DataFrame] = {}
    for child, column, parent in REFERENCES:
        values = t[child].groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("c"))
        if (parent, column) not in parent_keys:
            parent_keys[(parent, column)] = t[parent].select(
                F.col(column).alias("v"), F.lit(True).alias("_parent")).distinct()
        marked = values.join(parent_keys[(parent, column)], "v", "left")
        rows.append(marked.agg(
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("c"))), F.lit(0))
            .alias("null_rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNotNull() & F.col("_parent").isNull(),
                                    F.col("c"))), F.lit(0)).alias("orphan_rows"),
        ).select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                 F.lit(parent).alias("parent_table"), "null_rows", "orphan_rows"))
    return reduce(DataFrame.unionByName, rows)


RENTAL_CHECKS = ("return_before_rental", "missing_inventory", "missing_customer",
                 "missing_staff")


def checked_rentals(t: Tables) -> DataFrame:
    """Current rentals with ``reasons``: the names of the checks each fails, in order."""
    rentals = current_rentals_of(t)
    copies = t.inventory.select("inventory_id", F.lit(True).alias("_has_copy")).distinct()
    patrons = t.patron.select("customer_id", F.lit(True).alias("_has_customer")).distinct()
    joined = (rentals.join(copies, "inventory_id", "left")
              .join(patrons, "customer_id", "left"))
    failed = [
        F.when(F.col("return_date") < F.col("rental_date"), F.lit("return_before_rental")),
        F.when(F.col("_has_copy").isNull(), F.lit("missing_inventory")),
        F.when(F.col("_has_customer").isNull(), F.lit("missing_customer")),
        F.when(F.col("staff_id").isNull(), F.lit("missing_staff")),
    ]
    return joined.select(*RENTAL_COLUMNS, F.array_compact(F.array(*failed)).alias("reasons"))


def rental_intake_validation(t: Tables) -> DataFrame:
    """The quarantine: current rentals failing at least one check, with the reasons."""
    return checked_rentals(t).where(F.size("reasons") > 0)


def write_rental_intake(checked: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write passing rentals to ``clean_path`` and failing ones, with reasons,
    to ``quarantine_path``; every rental lands in exactly one of them."""
    checked.where(F.size("reasons") == 0).select(*RENTAL_COLUMNS).write.parquet(clean_path)
    checked.where(F.size("reasons") > 0).write.parquet(quarantine_path)


def _payment_reason(known_rentals: DataFrame, payments: DataFrame) -> DataFrame:
    marked = payments.join(known_rentals.select("rental_id", F.lit(True).alias("_known"))
                           .distinct(), "rental_id", "left")
    reason = (F.when(F.col("amount").isNull(), F.lit("null_amount"))
              .when(F.col("customer_id").isNull(), F.lit("null_customer"))
              .when(F.col("rental_id").isNull(), F.lit("null_rental"))
              .when(F.col("_known").isNull(), F.lit("unknown_rental")))
    return marked.select(*PAYMENT_COLUMNS, reason.alias("reason"))


def payment_intake_dedup(t: Tables) -> DataFrame:
    """Clean payments, one row per payment_id: amount, customer and a known rental present."""
    checked = _payment_reason(t.rental, distinct_payments(t.payment))
    return checked.where(F.col("reason").isNull()).select(*PAYMENT_COLUMNS)


def held_payments(spark: SparkSession, clean_path: str, quarantine_path: str) -> DataFrame:
    """Quarantined payments, with their reason, that no later load has released."""
    held = spark.read.parquet(quarantine_path)
    if not path_exists(spark, clean_path):
        return held
    return held.join(spark.read.parquet(clean_path).select("payment_id"), "payment_id",
                     "left_anti").select(*held.columns)


def ingest_payments(spark: SparkSession, payments: DataFrame, rentals: DataFrame,
                    clean_path: str, quarantine_path: str) -> None:
    """Append newly seen payments to the clean and quarantine tables.

    Payments whose payment_id is already in either table are skipped, so
    loading the same rows again, or rerunning after a stop, adds nothing.
    A payment held because its rental was unknown moves on to the clean table
    with the first load that knows the rental.  The quarantine table is only
    appended to; ``held_payments`` tells which of its rows are still held.
    """
    schema = table_schema("payment")
    seen = [spark.read.parquet(path).select("payment_id")
            for path in (clean_path, quarantine_path) if path_exists(spark, path)]
    fresh = distinct_payments(conform_schema(payments, schema))
    if seen:
        fresh = fresh.join(reduce(DataFrame.unionByName, seen).distinct(), "payment_id",
                           "left_anti")
    checked = _payment_reason(rentals, fresh)
    clean = checked.where(F.col("reason").isNull()).select(*PAYMENT_COLUMNS)
    if path_exists(spark, quarantine_path):
        waiting = held_payments(spark, clean_path, quarantine_path).where("reason = 'unknown_rental'")
        clean = clean.unionByName(waiting.select(*PAYMENT_COLUMNS).join(
            rentals.select("rental_id"), "rental_id", "left_semi"))
    clean.write.mode("append").parquet(clean_path)
    checked.where(F.col("reason").isNotNull()).write.mode("append").parquet(quarantine_path)


def merged_rentals(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Per rental_id, the row with the greatest last_update among target and changes."""
    schema = table_schema("rental")
    both = conform_schema(target, schema).unionByName(conform_schema(changes, schema))
    return current_rows(both, "rental_id", "last_update")


def rental_current_merge(t: Tables) -> DataFrame:
    """Current rentals merged from the change feed into an empty target."""
    empty = t.rental.sparkSession.createDataFrame([], table_schema("rental"))
    return merged_rentals(empty, t.rental)


def merge_into_table(spark: SparkSession, changes: DataFrame, table_root: str) -> int:
    """Upsert ``changes`` into the versioned current-rentals table at ``table_root``.

    The merge reads the latest committed version and writes the next one;
    merging the same input again, or any split of it in any order, gives the
    same table.  Returns the new version number.
    """
    version = latest_version(spark, table_root)
    target = read_version(spark, table_root, table_schema("rental"), version)
    write_version(merged_rentals(target, changes), table_root, version + 1)
    return version + 1


def export_rentals_by_month(t: Tables, path: str) -> DataFrame:
    """Write current rentals under one Parquet folder per rental month.

    Months present in this run replace their folders, as the caller asks by
    calling this; other months' folders are left as they are (dynamic
    partition overwrite).  Returns the rows written per month, read back
    from the written folders.
    """
    rentals = current_rentals_of(t).withColumn("rental_month", month_string("rental_date"))
    (rentals.repartitionByRange("rental_month", "rental_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("rental_month").parquet(path))
    spark = t.rental.sparkSession
    written = (spark.read.parquet(path)
               .withColumn("rental_month", F.col("rental_month").cast("string"))
               .join(rentals.select("rental_month").distinct(), "rental_month", "left_semi"))
    return written.groupBy("rental_month").agg(F.count(F.lit(1)).alias("rentals"))


def rentals_per_month(t: Tables) -> DataFrame:
    """Current rentals per rental month: what the monthly export writes."""
    return (current_rentals_of(t)
            .groupBy(month_string("rental_date").alias("rental_month"))
            .agg(F.count(F.lit(1)).alias("rentals")))


# SQL (DuckDB dialect) stating what each query returns.
_TABLES = ("category", "city", "store", "film", "actor", "film_actor", "film_category",
           "inventory", "address", "patron", "rental", "payment")
_FIRST = {"category": "category_id", "city": "city_id", "store": "store_id", "film": "film_id",
          "actor": "actor_id", "film_actor": "actor_id", "film_category": "film_id",
          "inventory": "inventory_id", "address": "address_id", "patron": "customer_id",
          "rental": "rental_id", "payment": "payment_id"}
CUR = """cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)"""

LOAD_CATALOG_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS n FROM {n}" for n in _TABLES)

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS distinct_rows, "
    f"(SELECT count(DISTINCT {_FIRST[n]}) FROM {n}) AS distinct_keys" for n in _TABLES)

REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table, "
    f"count(*) FILTER (WHERE x.{col} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE x.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {p} y WHERE y.{col} = x.{col})) AS orphan_rows FROM {c} x"
    for c, col, p in REFERENCES)

RENTAL_INTAKE_VALIDATION_SQL = f"""
WITH {CUR},
x AS (SELECT c.*, list_filter([
        CASE WHEN c.return_date < c.rental_date THEN 'return_before_rental' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = c.inventory_id)
             THEN 'missing_inventory' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM patron p WHERE p.customer_id = c.customer_id)
             THEN 'missing_customer' END,
        CASE WHEN c.staff_id IS NULL THEN 'missing_staff' END], lambda r: r IS NOT NULL) AS reasons
      FROM cur c)
SELECT * FROM x WHERE len(reasons) > 0
"""

PAYMENT_INTAKE_DEDUP_SQL = """
SELECT DISTINCT * FROM payment p
WHERE amount IS NOT NULL AND customer_id IS NOT NULL AND rental_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
"""

RENTAL_CURRENT_MERGE_SQL = f"""
WITH {CUR}
SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update FROM cur
"""

RENTALS_PER_MONTH_SQL = f"""
WITH {CUR}
SELECT strftime(timezone('UTC', rental_date), '%Y-%m') AS rental_month, count(*) AS rentals
FROM cur GROUP BY ALL
"""
