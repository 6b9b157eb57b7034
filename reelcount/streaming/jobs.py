"""Streaming jobs over the rental and payment change files.

Each job reads new Parquet files as they land in a folder (``readStream``),
keeps its progress in a checkpoint folder and its results in versioned
state tables (``streaming.state``), and can run continuously
(``processing_time``) or drain what has arrived and stop (the default,
``availableNow``).  Each returns its current result as a DataFrame read from
its state.  The folders are parameters: checkpoint and state folders must be
on storage every executor and the driver can reach.

* ``ingest_rentals``            -- current rentals table, upserted per batch.
* ``store_daily_rentals``       -- rentals per store and day, corrected by late rows.
* ``hourly_sliding_rentals``    -- rentals per one-hour window sliding by 15 minutes.
* ``open_rentals_by_store``     -- copies currently out per store.
* ``customer_visits``           -- rentals grouped into store visits (30-minute gaps).
* ``match_payments``            -- payments matched to their rental within 30 days.
* ``late_arrival_monitor``      -- how late change rows reach the extract, per day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcount.plans.activity import visits
from reelcount.schemas import table_schema
from reelcount.sources.versioned import read_parts, read_version, write_version
from reelcount.streaming.state import advance_counts, advance_current, read_current

PAYMENT_SCHEMA = table_schema("payment")
MICROS_PER_DAY = 86_400_000_000


def change_stream(spark: SparkSession, source: str, table: str = "rental",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of a table's change feed, as a stream with its declared schema."""
    reader = spark.readStream.schema(table_schema(table)).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               processing_time: str | None = None, name: str | None = None):
    """Start ``stream`` with a per-batch handler.

    Without ``processing_time`` the query processes everything that has
    arrived and stops.  With it, the query keeps running under ``name``
    (``spark.streams.active`` lists it; stop it there) and its handle is
    returned; the jobs below then return the state committed so far.
    """
    def guarded(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(guarded).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return None


def _current(state: str) -> str:
    return f"{state.rstrip('/')}/current"


def _table(state: str, name: str) -> str:
    return f"{state.rstrip('/')}/{name}"


def ingest_rentals(spark: SparkSession, source: str, state: str, checkpoint: str,
                   max_files_per_trigger: int | None = None,
                   processing_time: str | None = None) -> DataFrame:
    """Upsert rental change files into the current-rentals table; returns that table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        advance_current(spark, batch, _current(state), batch_id)

    run_stream(change_stream(spark, source, "rental", max_files_per_trigger), handle,
               checkpoint, processing_time, "rental_ingest")
    return read_current(spark, _current(state))


def _counting_job(spark: SparkSession, source: str, state: str, checkpoint: str,
                  keys_of: Callable[[DataFrame], DataFrame], key_schema: T.StructType,
                  count_col: str, max_files_per_trigger: int | None,
                  processing_time: str | None, name: str) -> DataFrame:
    counts = _table(state, "counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        old, new = advance_current(spark, batch, _current(state), batch_id)
        changes = (new.withColumn("delta", F.lit(1))
                   .unionByName(old.withColumn("delta", F.lit(-1))))
        advance_counts(spark, counts, batch_id, key_schema, keys_of(changes), count_col)

    run_stream(change_stream(spark, source, "rental", max_files_per_trigger), handle,
               checkpoint, processing_time, name)
    schema = T.StructType(key_schema.fields + [T.StructField(count_col, T.LongType())])
    return read_version(spark, counts, schema)


def store_daily_rentals(spark: SparkSession, source: str, inventory: DataFrame, state: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        processing_time: str | None = None) -> DataFrame:
    """Rentals per store (of the current copy) and UTC day of the current rental_date."""
    # Joined by shuffling: the number of copies grows with the shops, too many to broadcast to every batch.
    copies = inventory.select("inventory_id", "store_id").hint("merge")

    def keys_of(rows: DataFrame) -> DataFrame:
        per_copy = rows.groupBy("inventory_id", F.date_trunc("day", "rental_date").alias(
            "window_start")).agg(F.sum("delta").alias("delta"))
        return per_copy.join(copies, "inventory_id")

    key_schema = T.StructType([T.StructField("store_id", T.LongType()),
                               T.StructField("window_start", T.TimestampType())])
    counts = _counting_job(spark, source, state, checkpoint, keys_of, key_schema, "rentals",
                           max_files_per_trigger, processing_time, "store_daily_rentals")
    return counts.select("store_id", "window_start",
                         (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"),
                         "rentals")


def hourly_sliding_rentals(spark: SparkSession, source: str, state: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           processing_time: str | None = None) -> DataFrame:
    """Rentals per one-hour window starting at every multiple of 15 minutes (UTC)."""
    def keys_of(rows: DataFrame) -> DataFrame:
        return rows.select(F.window("rental_date", "1 hour", "15 minutes").start
                           .alias("window_start"), "delta")

    key_schema = T.StructType([T.StructField("window_start", T.TimestampType())])
    counts = _counting_job(spark, source, state, checkpoint, keys_of, key_schema, "rentals",
                           max_files_per_trigger, processing_time, "hourly_sliding_rentals")
    return counts.select("window_start",
                         (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                         "rentals")


def open_rentals_by_store(spark: SparkSession, source: str, inventory: DataFrame, state: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          processing_time: str | None = None) -> DataFrame:
    """Copies out on rental per store: current rows with no return and an existing copy."""
    # Joined by shuffling: the number of copies grows with the shops, too many to broadcast to every batch.
    copies = inventory.select("inventory_id", "store_id").hint("merge")

    def keys_of(rows: DataFrame) -> DataFrame:
        per_copy = (rows.where(F.col("return_date").isNull())
                    .groupBy("inventory_id").agg(F.sum("delta").alias("delta")))
        return per_copy.join(copies, "inventory_id")

    key_schema = T.StructType([T.StructField("store_id", T.LongType())])
    return _counting_job(spark, source, state, checkpoint, keys_of, key_schema, "open_rentals",
                         max_files_per_trigger, processing_time, "open_rentals")


VISIT_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("visit_start", T.TimestampType()),
    T.StructField("visit_end", T.TimestampType()), T.StructField("rentals", T.LongType())])

CUT_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("_cut", T.TimestampType())])


def customer_visits(spark: SparkSession, source: str, state: str, checkpoint: str,
                    gap_minutes: int = 30, max_files_per_trigger: int | None = None,
                    processing_time: str | None = None) -> DataFrame:
    """Visits of each customer, kept up to date as change rows arrive.

    A new rental only extends or joins visits, so it is merged into those
    known, without reading the rentals they came from.  A return changes no
    visit.  Where a row moves a rental to another time or customer, the visit
    it leaves may split: that customer's visits are then recomputed from a
    cut -- the start of the earliest visit ending within ``gap_minutes``
    before the earliest rental taken away, or that rental's time.
    """
    table, cuts_t = _table(state, "visits"), _table(state, "cuts")
    reach = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")

    def handle(batch: DataFrame, batch_id: int) -> None:
        old, new = advance_current(spark, batch, _current(state), batch_id,
                                   of=("customer_id", "rental_date"))
        points = (old.where(F.col("customer_id").isNotNull())
                  .groupBy("customer_id").agg(F.min("rental_date").alias("_first")))
        prev = read_version(spark, table, VISIT_SCHEMA, batch_id)
        reaching = (prev.where(F.col("visit_end") >= _earliest(old, "rental_date") - reach)
                    .join(points, "customer_id")
                    .where(F.col("visit_end") >= F.col("_first") - reach)
                    .groupBy("customer_id").agg(F.min("visit_start").alias("_start")))
        # Written once, since the rentals and the visits kept are both cut by them.
        write_version(_cut_points(points, reaching), cuts_t, batch_id + 1)
        cuts = read_version(spark, cuts_t, CUT_SCHEMA, batch_id + 1)
        current = read_current(spark, _current(state), batch_id + 1)
        tail = (current.select("rental_id", "customer_id", "rental_date")
                .where(F.col("rental_date") >= _earliest(cuts, "_cut"))
                .join(cuts, "customer_id")
                .where(F.col("rental_date") >= F.col("_cut")).drop("_cut"))
        added = (new.select("rental_id", "customer_id", "rental_date").join(cuts, "customer_id", "left")
                 .where(F.col("_cut").isNull() | (F.col("rental_date") < F.col("_cut"))).drop("_cut"))
        kept = (prev.join(cuts, "customer_id", "left")
                .where(F.col("_cut").isNull() | (F.col("visit_start") < F.col("_cut")))
                .select(*VISIT_SCHEMA.fieldNames()))
        merged = visits(tail.unionByName(added), gap_minutes, kept)
        write_version(merged.select(*VISIT_SCHEMA.fieldNames()), table, batch_id + 1)

    run_stream(change_stream(spark, source, "rental", max_files_per_trigger), handle,
               checkpoint, processing_time, "customer_visits")
    return read_version(spark, table, VISIT_SCHEMA)


def _earliest(rows: DataFrame, time: str) -> F.Column:
    """The least ``time`` as a constant, so that scans skip what is older; NULL, for no scan, without rows."""
    least = rows.agg(F.unix_micros(F.min(time))).first()[0]
    return F.timestamp_micros(F.lit(least).cast("bigint"))


def _cut_points(points: DataFrame, reaching: DataFrame) -> DataFrame:
    """Per touched customer, the time from which its visits are recomputed."""
    return points.join(reaching, "customer_id", "left").select(
        "customer_id", F.least("_first", F.coalesce("_start", "_first")).alias("_cut"))


MATCH_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()), T.StructField("rental_id", T.LongType()),
    T.StructField("amount", T.DecimalType(5, 2)), T.StructField("payment_date", T.TimestampType()),
    T.StructField("rental_date", T.TimestampType()), T.StructField("_version", T.TimestampType())])
SEEN_RENTALS = T.StructType([
    T.StructField("rental_id", T.LongType()), T.StructField("rental_date", T.TimestampType()),
    T.StructField("last_update", T.TimestampType())])
SEEN_PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()), T.StructField("rental_id", T.LongType()),
    T.StructField("amount", T.DecimalType(5, 2)), T.StructField("payment_date", T.TimestampType())])


def _matches(payments: DataFrame, rentals: DataFrame, window_days: int) -> DataFrame:
    limit = F.unix_micros("rental_date") + F.lit(window_days * MICROS_PER_DAY)
    return (payments.join(rentals, "rental_id")
            .where((F.col("payment_date") >= F.col("rental_date"))
                   & (F.unix_micros("payment_date") <= limit))
            .select("payment_id", "rental_id", "amount", "payment_date", "rental_date",
                    F.col("last_update").alias("_version")))


def _best_match(matches: DataFrame) -> DataFrame:
    """Per payment, the match with the rental row of greatest last_update."""
    best = matches.groupBy("payment_id").agg(
        F.max(F.struct("_version", "rental_date", "rental_id", "amount", "payment_date"))
        .alias("m"))
    return best.select("payment_id", "m.rental_id", "m.amount", "m.payment_date",
                       "m.rental_date", "m._version")


def match_payments(spark: SparkSession, rental_source: str, payment_source: str, state: str,
                   checkpoint: str, window_days: int = 30,
                   max_files_per_trigger: int | None = None,
                   processing_time: str | None = None) -> DataFrame:
    """Match each payment with a rental row of its rental_id dated at most
    ``window_days`` before it, as files of both feeds arrive.

    Each batch matches its new payments against every rental row seen so far
    and its new rental rows against every payment seen so far.  The rows
    seen and the matches found are append-only tables: a batch adds one part
    to each and rewrites nothing.  Per payment, the match with the rental
    row of greatest last_update wins, decided when the result is read.
    """
    rentals_t, payments_t, matches_t = (_table(state, n) for n in ("rentals", "payments",
                                                                   "matches"))
    tagged_cols = ["_kind", "rental_id", "rental_date", "last_update", "payment_id", "amount",
                   "payment_date"]
    r = change_stream(spark, rental_source, "rental", max_files_per_trigger).select(
        F.lit("r").alias("_kind"), "rental_id", "rental_date", "last_update",
        F.lit(None).cast("bigint").alias("payment_id"),
        F.lit(None).cast("decimal(5,2)").alias("amount"),
        F.lit(None).cast("timestamp").alias("payment_date"))
    p = change_stream(spark, payment_source, "payment", max_files_per_trigger).select(
        F.lit("p").alias("_kind"), "rental_id", F.lit(None).cast("timestamp").alias("rental_date"),
        F.lit(None).cast("timestamp").alias("last_update"), "payment_id", "amount",
        "payment_date")

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen_r = read_parts(spark, rentals_t, SEEN_RENTALS, batch_id)
        seen_p = read_parts(spark, payments_t, SEEN_PAYMENTS, batch_id)
        new_r = (batch.where(F.col("_kind") == "r").select(*SEEN_RENTALS.fieldNames())
                 .where(F.col("rental_id").isNotNull()).distinct()
                 .join(seen_r, SEEN_RENTALS.fieldNames(), "left_anti"))
        new_p = (batch.where(F.col("_kind") == "p").select(*SEEN_PAYMENTS.fieldNames())
                 .dropDuplicates(["payment_id"])
                 .join(seen_p.select("payment_id"), "payment_id", "left_anti"))
        # Written first and read back, so that matching does not look for the new rows again.
        write_version(new_r, rentals_t, batch_id + 1)
        write_version(new_p, payments_t, batch_id + 1)
        new_r = read_version(spark, rentals_t, SEEN_RENTALS, batch_id + 1)
        new_p = read_version(spark, payments_t, SEEN_PAYMENTS, batch_id + 1)
        found = (_matches(new_p.where(F.col("rental_id").isNotNull()),
                          seen_r.unionByName(new_r), window_days)
                 .unionByName(_matches(seen_p.where(F.col("rental_id").isNotNull()), new_r,
                                       window_days)))
        write_version(found, matches_t, batch_id + 1)

    run_stream(r.unionByName(p).select(*tagged_cols), handle, checkpoint, processing_time,
               "payment_matches")
    return _best_match(read_parts(spark, matches_t, MATCH_SCHEMA)).drop("_version")


ARRIVAL_SCHEMA = T.StructType([
    T.StructField("arrival_day", T.DateType()), T.StructField("rows", T.LongType()),
    T.StructField("late_rows", T.LongType()), T.StructField("max_lateness_hours", T.DoubleType())])
COUNTED_SCHEMA = T.StructType([
    T.StructField("rental_id", T.LongType()), T.StructField("last_update", T.TimestampType()),
    T.StructField("_late", T.LongType())])


def late_arrival_monitor(spark: SparkSession, source: str, state: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         processing_time: str | None = None) -> DataFrame:
    """Per UTC day of last_update: distinct change rows, those arriving more
    than a day after their last event, and the greatest lateness in hours.

    Copies of a row, which (rental_id, last_update) identifies, count once
    however late they arrive.  The rows counted are an append-only table: a
    batch adds one part and compares its rows only with those counted of the
    same times of arrival, so neither memory nor the work of a batch grows
    with the history.
    """
    table, counted = _table(state, "arrivals"), _table(state, "counted")

    def handle(batch: DataFrame, batch_id: int) -> None:
        event = F.greatest(F.col("rental_date"), F.col("return_date"))
        lateness = F.unix_micros("last_update") - F.unix_micros(event)
        low, high = batch.agg(F.min(F.unix_micros("last_update")),
                              F.max(F.unix_micros("last_update"))).first()
        at = F.col("last_update")
        seen = read_parts(spark, counted, COUNTED_SCHEMA, batch_id).where(
            at.isNull() | at.between(*[F.timestamp_micros(F.lit(t).cast("bigint"))
                                       for t in (low, high)]))
        rows = batch.select("rental_id", "last_update", lateness.alias("_late")).dropDuplicates(
            ["rental_id", "last_update"])
        fresh = rows.alias("n").join(
            seen.alias("s"), F.col("n.rental_id").eqNullSafe(F.col("s.rental_id"))
            & F.col("n.last_update").eqNullSafe(F.col("s.last_update")), "left_anti")
        write_version(fresh, counted, batch_id + 1)
        day = (read_version(spark, counted, COUNTED_SCHEMA, batch_id + 1)
               .select(F.to_date("last_update").alias("arrival_day"), "_late")
               .groupBy("arrival_day")
               .agg(F.count(F.lit(1)).alias("_rows"),
                    F.count(F.when(F.col("_late") > F.lit(MICROS_PER_DAY), 1)).alias("_late_rows"),
                    F.max("_late").alias("_max")))
        prev = read_version(spark, table, ARRIVAL_SCHEMA, batch_id)
        merged = prev.join(day, "arrival_day", "full").select(
            "arrival_day",
            (F.coalesce("rows", F.lit(0)) + F.coalesce("_rows", F.lit(0))).alias("rows"),
            (F.coalesce("late_rows", F.lit(0)) + F.coalesce("_late_rows", F.lit(0)))
            .alias("late_rows"),
            F.greatest("max_lateness_hours", F.col("_max") / F.lit(3_600_000_000.0))
            .alias("max_lateness_hours"))
        write_version(merged, table, batch_id + 1)

    run_stream(change_stream(spark, source, "rental", max_files_per_trigger), handle,
               checkpoint, processing_time, "late_arrivals")
    return read_version(spark, table, ARRIVAL_SCHEMA)
