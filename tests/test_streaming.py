"""Streaming jobs stopped and restarted part-way give the batch answers.

The change files of the odd-row tables are cut into slices that land in two
batches; between the batches the query stops and is started again on the same
checkpoint and state folders.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oracle import assert_same_rows, data_dir, rows_of_spark
from reelcount.operators.current import current_rentals
from reelcount.plans import activity
from reelcount.sources.tables import open_tables, read_parquet_table
from reelcount.streaming import jobs
from reelcount.streaming.state import (advance_counts, advance_current, read_current,
                                       touched_months)
from pyspark.sql import functions as F

SLICES = 6


def _utc(data: pa.Table) -> pa.Table:
    """Timestamps as UTC instants in microseconds, whatever the source wrote."""
    fields = [pa.field(f.name, pa.timestamp("us", tz="UTC"))
              if pa.types.is_timestamp(f.type) else f for f in data.schema]
    return data.cast(pa.schema(fields))


def land(table: str, target: str, parts: range) -> None:
    os.makedirs(target, exist_ok=True)
    data = _utc(pq.read_table(f"{data_dir('odd')}/{table}.parquet"))
    step = -(-data.num_rows // SLICES)
    for i in parts:
        path = os.path.join(target, f"part-{i:05d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture
def folders(scratch_dir):
    return {n: os.path.join(scratch_dir, n) for n in ("rental", "payment", "state", "ckpt")}


def two_rounds(run, folders, tables=("rental",)):
    for t in tables:
        land(t, folders[t], range(0, 3))
    run()
    for t in tables:
        land(t, folders[t], range(3, SLICES))
    return run()


def test_ingest_survives_restart(spark, folders):
    got = two_rounds(lambda: jobs.ingest_rentals(spark, folders["rental"], folders["state"],
                                                 folders["ckpt"], 1), folders)
    want = current_rentals(read_parquet_table(spark, data_dir("odd"), "rental"))
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_store_daily_counts_correct_after_late_rows(spark, folders):
    inventory = read_parquet_table(spark, data_dir("odd"), "inventory")
    got = two_rounds(lambda: jobs.store_daily_rentals(
        spark, folders["rental"], inventory, folders["state"], folders["ckpt"], 2), folders)
    cur = current_rentals(read_parquet_table(spark, data_dir("odd"), "rental"))
    want = (cur.join(inventory.select("inventory_id", "store_id"), "inventory_id")
            .groupBy("store_id", F.date_trunc("day", "rental_date").alias("window_start"))
            .count())
    assert_same_rows(rows_of_spark(got.drop("window_end")), rows_of_spark(want))


def test_visits_survive_restart(spark, folders):
    got = two_rounds(lambda: jobs.customer_visits(spark, folders["rental"], folders["state"],
                                                  folders["ckpt"], 30, 2), folders)
    want = activity.customer_visit_sessions(open_tables(spark, data_dir("odd")))
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_payment_matches_survive_restart(spark, folders):
    got = two_rounds(lambda: jobs.match_payments(spark, folders["rental"], folders["payment"],
                                                 folders["state"], folders["ckpt"], 30, 1),
                     folders, ("rental", "payment"))
    rental = read_parquet_table(spark, data_dir("odd"), "rental")
    payment = read_parquet_table(spark, data_dir("odd"), "payment").dropDuplicates(["payment_id"])
    m = (payment.join(rental.select("rental_id", "rental_date", "last_update"), "rental_id")
         .where((F.col("payment_date") >= F.col("rental_date"))
                & (F.col("payment_date") <= F.col("rental_date") + F.expr("INTERVAL 30 DAYS"))))
    best = m.groupBy("payment_id").agg(F.max(F.struct("last_update", "rental_date")).alias("b"))
    want = (payment.join(best, "payment_id")
            .select("payment_id", "rental_id", "amount", "payment_date", "b.rental_date"))
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def _write_rows(spark, rows, folder, name, stamp):
    # Made-up rental change rows for the test.
    df = spark.createDataFrame(rows, "rental_id long, rental_date timestamp, inventory_id long, "
                                     "customer_id long, return_date timestamp, staff_id long, "
                                     "last_update timestamp")
    tmp = os.path.join(folder, "_tmp_" + name)
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    target = os.path.join(folder, name)
    os.rename(os.path.join(tmp, part), target)
    os.utime(target, (stamp, stamp))


def test_visits_split_and_merge_as_rows_change(spark, folders):
    from fixtures import ts
    day = "2024-05-01 "
    first = [(1, ts(day + "10:00:00"), 1, 7, None, 1, ts(day + "10:00:00")),
             (2, ts(day + "10:20:00"), 1, 7, None, 1, ts(day + "10:20:00")),
             (3, ts(day + "10:50:00"), 1, 7, None, 1, ts(day + "10:50:00")),
             (4, ts(day + "09:00:00"), 1, 8, None, 1, ts(day + "09:00:00")),
             (5, ts(day + "10:00:00"), 1, 8, None, 1, ts(day + "10:00:00")),
             (6, ts("2024-03-01 08:00:00"), 1, 8, None, 1, ts("2024-03-01 08:00:00"))]
    later = [(2, ts(day + "12:00:00"), 1, 7, None, 1, ts(day + "13:00:00")),
             (7, ts(day + "09:30:00"), 1, 8, None, 1, ts(day + "13:00:00")),
             (1, ts(day + "10:00:00"), 1, 7, None, 1, ts("2024-04-01 00:00:00"))]
    os.makedirs(folders["rental"])
    _write_rows(spark, first, folders["rental"], "part-00000.parquet", 1_700_000_000)
    jobs.customer_visits(spark, folders["rental"], folders["state"], folders["ckpt"])
    _write_rows(spark, later, folders["rental"], "part-00001.parquet", 1_700_000_001)
    got = jobs.customer_visits(spark, folders["rental"], folders["state"], folders["ckpt"])
    assert sorted((r.customer_id, r.visit_start.strftime("%m-%d %H:%M"),
                   r.visit_end.strftime("%H:%M"), r.rentals) for r in got.collect()) == [
        (7, "05-01 10:00", "10:00", 1), (7, "05-01 10:50", "10:50", 1),
        (7, "05-01 12:00", "12:00", 1),
        (8, "03-01 08:00", "08:00", 1), (8, "05-01 09:00", "10:00", 3)]


def test_visits_follow_rentals_that_come_move_and_return(spark, folders):
    """Three batches of made-up rows: new rentals, corrected dates and customers, returns and copies."""
    from fixtures import ts
    rng = random.Random(5)
    os.makedirs(folders["rental"])
    known, rows = {}, []
    for batch in range(3):
        arrived = []
        for rid in [*range(batch * 60, batch * 60 + 60), *rng.sample(sorted(known), min(len(known), 15))]:
            at, customer = known.get(rid, (None, None))
            if at is None or rng.random() < 0.4:
                at = ts("2024-05-01 00:00:00") + dt.timedelta(minutes=rng.randrange(900))
                customer = rng.choice([1, 1, 1, 2, 3, None])
            known[rid] = at, customer
            back = at + dt.timedelta(days=2) if rng.random() < 0.5 else None
            arrived.append((rid, at, 1, customer, back, 1, ts(f"2024-06-0{batch + 1} 00:00:00")))
        rows += arrived
        _write_rows(spark, arrived + arrived[:5], folders["rental"], f"part-0000{batch}.parquet",
                    1_700_000_000 + batch)
    got = jobs.customer_visits(spark, folders["rental"], folders["state"], folders["ckpt"], 30, 1)
    want = activity.visits(current_rentals(spark.read.parquet(folders["rental"])))
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_new_rentals_join_visits_without_reading_older_rentals(spark, folders, monkeypatch):
    from fixtures import ts
    files = []

    def kept(rentals, *rest):
        files.append(rentals.inputFiles())
        return activity.visits(rentals, *rest)

    monkeypatch.setattr(jobs, "visits", kept)
    os.makedirs(folders["rental"])
    for i, at in enumerate([ts("2024-05-31 23:50:00"), ts("2024-06-01 00:10:00")]):
        _write_rows(spark, [(i, at, 1, 7, None, 1, at)], folders["rental"], f"part-0000{i}.parquet",
                    1_700_000_000 + i)
    got = jobs.customer_visits(spark, folders["rental"], folders["state"], folders["ckpt"], 30, 1)
    assert [r.rentals for r in got.collect()] == [2]
    assert len(files) == 2 and files[1] and not any("/v00000001-" in f for f in files[1] if "/data/" in f)


def _shuffles(frame) -> int:
    return frame._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_visits_shuffle_the_rentals_twice(spark):
    rentals = read_parquet_table(spark, data_dir("odd"), "rental")
    assert _shuffles(activity.visits(rentals)) == 2


def test_changed_rows_are_read_without_repeating_the_merge(spark, folders):
    rental = read_parquet_table(spark, data_dir("odd"), "rental")
    old, new = advance_current(spark, rental, folders["state"], 0)
    assert _shuffles(old) == _shuffles(new) == 0
    assert (old.count(), new.count()) == (0, current_rentals(rental).count())


def test_copies_are_not_broadcast_to_every_batch(spark, folders, monkeypatch):
    plans = []

    def kept(session, root, batch_id, key_schema, deltas, count_col):
        plans.append(deltas._jdf.queryExecution().executedPlan().toString())
        advance_counts(session, root, batch_id, key_schema, deltas, count_col)

    monkeypatch.setattr(jobs, "advance_counts", kept)
    land("rental", folders["rental"], range(0, 1))
    inventory = read_parquet_table(spark, data_dir("odd"), "inventory")
    for job in (jobs.open_rentals_by_store, jobs.store_daily_rentals):
        where = [os.path.join(folders[n], job.__name__) for n in ("state", "ckpt")]
        job(spark, folders["rental"], inventory, *where)
    assert len(plans) == 2 and not any("Broadcast" in p for p in plans)


def test_rental_ids_of_a_batch_are_not_broadcast(spark, folders):
    rental = read_parquet_table(spark, data_dir("odd"), "rental")
    advance_current(spark, rental, folders["state"], 0)
    months = touched_months(read_current(spark, folders["state"]), rental)
    assert "Broadcast" not in months._jdf.queryExecution().executedPlan().toString()
    month = F.coalesce(F.date_format("rental_date", "yyyy-MM"), F.lit("none"))
    assert set(months.collect()) == set(rental.select(month).distinct().collect())


def test_late_arrivals_count_copies_once_without_a_state_store(spark, folders):
    land("rental", folders["rental"], range(0, SLICES))
    land("rental", folders["payment"], range(0, SLICES))
    for name in os.listdir(folders["payment"]):  # every row arrives again, after all the others
        path = os.path.join(folders["rental"], "part-1" + name[6:])
        os.rename(os.path.join(folders["payment"], name), path)
        os.utime(path, (1_700_001_000, 1_700_001_000))
    got = jobs.late_arrival_monitor(spark, folders["rental"], folders["state"], folders["ckpt"], 4)
    rows = read_parquet_table(spark, data_dir("odd"), "rental").dropDuplicates(
        ["rental_id", "last_update"])
    want = rows.groupBy(F.to_date("last_update").alias("arrival_day")).count()
    assert_same_rows(rows_of_spark(got.select("arrival_day", F.col("rows").alias("count"))),
                     rows_of_spark(want))
    assert not os.path.exists(os.path.join(folders["ckpt"], "state"))
