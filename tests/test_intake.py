"""Landing jobs: merges, idempotent intake, monthly export, JDBC, schemas.

Rows are made up for the tests or taken from the odd-row tables.
"""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fixtures import frame, ts
from oracle import data_dir
from reelcount.plans import intake
from reelcount.sources.tables import SchemaMismatch, open_tables


def key_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_payment_intake_twice_adds_nothing(spark, scratch_dir):
    t = open_tables(spark, data_dir("odd"))
    clean, quarantine = (os.path.join(scratch_dir, n) for n in ("clean", "quarantine"))
    intake.ingest_payments(spark, t.payment, t.rental, clean, quarantine)
    first = (spark.read.parquet(clean).count(), spark.read.parquet(quarantine).count())
    intake.ingest_payments(spark, t.payment, t.rental, clean, quarantine)
    assert (spark.read.parquet(clean).count(), spark.read.parquet(quarantine).count()) == first
    assert first[0] == intake.payment_intake_dedup(t).count()
    assert sum(first) == t.payment.select("payment_id").distinct().count()
    reasons = {r[0] for r in spark.read.parquet(quarantine).select("reason").distinct().collect()}
    assert reasons <= {"null_amount", "null_customer", "null_rental", "unknown_rental"}


def test_payment_waits_for_its_rental(spark, scratch_dir):
    """Payments loaded before their rentals end in the same clean table."""
    t = open_tables(spark, data_dir("odd"))
    clean, quarantine = (os.path.join(scratch_dir, n) for n in ("clean", "quarantine"))
    early = t.rental.where("rental_id % 3 = 0")
    intake.ingest_payments(spark, t.payment, early, clean, quarantine)
    held = intake.held_payments(spark, clean, quarantine)
    assert held.where("reason = 'unknown_rental'").count() > 0
    nothing = t.payment.limit(0)
    for _ in range(2):
        intake.ingest_payments(spark, nothing, t.rental, clean, quarantine)
        assert key_rows(spark.read.parquet(clean)) == key_rows(intake.payment_intake_dedup(t))
    held = intake.held_payments(spark, clean, quarantine)
    assert (held.count() + spark.read.parquet(clean).count()
            == t.payment.select("payment_id").distinct().count())


def test_rental_intake_splits_every_rental_once(spark, scratch_dir):
    t = open_tables(spark, data_dir("odd"))
    clean, quarantine = (os.path.join(scratch_dir, n) for n in ("clean", "quarantine"))
    intake.write_rental_intake(intake.checked_rentals(t), clean, quarantine)
    ids_clean = {r[0] for r in spark.read.parquet(clean).select("rental_id").collect()}
    ids_bad = {r[0] for r in spark.read.parquet(quarantine).select("rental_id").collect()}
    assert not ids_clean & ids_bad
    assert len(ids_clean | ids_bad) == t.rental.select("rental_id").distinct().count()


def test_monthly_export_replaces_only_written_months(spark, scratch_dir):
    t = open_tables(spark, data_dir("sf0.001"))
    path = os.path.join(scratch_dir, "export")
    counts = dict(key_rows(intake.export_rentals_by_month(t, path)))
    assert counts == dict(key_rows(intake.rentals_per_month(t)))
    months = sorted(os.listdir(path))
    assert "rental_month=2024-01" in months
    only_march = open_tables(spark, data_dir("sf0.001"))
    only_march._frames["rental"] = only_march.rental.where(
        F.date_format("rental_date", "yyyy-MM") == "2024-03")
    intake.export_rentals_by_month(only_march, path)
    again = spark.read.parquet(path).groupBy("rental_month").count()
    assert dict((str(k), v) for k, v in key_rows(again)) == counts


def test_load_catalog_checks_columns_and_values(spark):
    good = intake.load_catalog(lambda n: spark.read.parquet(f"{data_dir('odd')}/{n}.parquet"))
    assert dict(key_rows(good))["rental"] == 15351
    missing = frame(spark, "category", ["category_id", "name"], [(1, "x")]).drop("name")
    with pytest.raises(SchemaMismatch):
        intake.load_catalog(lambda n: missing, names=("category",))
    bad = spark.createDataFrame([("1", "x", ts("2020-01-01 00:00:00")),
                                 ("one", "y", ts("2020-01-01 00:00:00"))],
                                "category_id string, name string, last_update timestamp")
    with pytest.raises(PySparkException):
        intake.load_catalog(lambda n: bad, names=("category",)).collect()
