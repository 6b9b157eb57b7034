"""Jobs that write tables: nightly loads, erasure, the word index, returns and the database copy.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import re
import unicodedata
import uuid
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import duck_for
from fixtures import EPOCH, tables
from oracle import assert_same_rows, data_dir, rows_of_spark, rows_of_sql
from reelcount.plans import erasure, forecast, nightly, search
from reelcount.sources.tables import open_tables

DAY = dt.timedelta(days=1)


@pytest.fixture
def nights(spark):
    """Six days of rental versions and payments, some before their rental, some never matched."""
    rng = random.Random(5)
    rentals = [(rng.choice([1, 2, 3, 4, 2_000_000]), EPOCH + DAY * rng.randrange(6)) for _ in range(12)]
    rentals = [(i, at, i % 3 or None) for i, at in rentals]
    paid = [(i, rng.choice([1, 2, 3, 4, 2_000_000, 9, None]), rng.choice([7, 7, 7, None]),
             rng.choice([Decimal(1), Decimal(0), Decimal(-1), None]), EPOCH + DAY * rng.randrange(6)) for i in range(40)]
    return tables(spark, {
        "rental": (["rental_id", "last_update", "inventory_id"], rentals + rentals[:3]),
        "payment": (["payment_id", "rental_id", "customer_id", "amount", "payment_date"], paid + paid[:5])})


def _loaded(spark, root):
    return {name: Counter(nightly.read_nightly(spark, root, name).collect()) for name in nightly.SCHEMAS}


def test_any_split_of_nights_gives_the_same_tables(spark, scratch_dir, nights, monkeypatch):
    days = [(EPOCH + DAY * n).date() for n in range(6)]
    nightly.load_nights(spark, nights.rental, nights.payment, f"{scratch_dir}/once", days[-1])
    want = _loaded(spark, f"{scratch_dir}/once")
    assert want["payments"] and want["waiting"] and want["rejected"]
    assert any(r.payments_released for r in want["report"])
    assert len({r.rental_id for r in want["rentals"]}) == sum(want["rentals"].values())

    split = f"{scratch_dir}/split"
    for day in (days[0], days[2], days[1], days[2]):  # a day again, and an earlier one
        nightly.load_nights(spark, nights.rental, nights.payment, split, day)

    def stops(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(nightly, "write_version", stops)
        with pytest.raises(RuntimeError):
            nightly.load_nights(spark, nights.rental, nights.payment, split, days[4])
    for day in days[3:]:
        nightly.load_nights(spark, nights.rental, nights.payment, split, day)
    assert _loaded(spark, split) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nightly_report_equals_sql(spark, scratch_dir, folder):
    got = nightly.nightly_extract_load(spark, open_tables(spark, data_dir(folder)), scratch_dir)
    assert_same_rows(rows_of_spark(got), rows_of_sql(duck_for(folder), nightly.NIGHTLY_LOADS_SQL))


def test_erasure_keeps_addresses_that_others_name(spark, scratch_dir):
    t = tables(spark, {
        "patron": (["customer_id", "first_name", "email", "address_id", "activebool"],
                   [(1, "A", "a@x.test", 1, False), (2, "B", "a@x.test", 1, False), (3, "C", None, 2, False),
                    (4, "D", "d@x.test", 2, True), (5, "E", None, 3, False), (6, "F", None, None, None)]),
        "address": (["address_id", "address"], [(i, f"street {i}") for i in (1, 2, 3, 4)]),
        "staff": (["staff_id", "address_id"], [(1, 3), (2, None)])})
    done = erasure.erase_customers(spark, t, f"{scratch_dir}/a")
    assert sorted(map(tuple, done.collect())) == [("address", 1), ("patron", 1), ("patron", 2), ("patron", 3), ("patron", 5)]
    after = {name: spark.read.parquet(f"{scratch_dir}/a/{name}.parquet") for name in ("patron", "address")}
    assert sorted(r.address_id for r in after["address"].collect()) == [2, 3, 4]
    people = {r.customer_id: r for r in after["patron"].collect()}
    assert all(people[i][c] is None for i in (1, 2, 3, 5) for c in erasure.PERSONAL)
    assert {tuple(people[i]) for i in (4, 6)} == {tuple(r) for r in t.patron.where("customer_id in (4, 6)").collect()}

    again = type(t).from_frames({**after, "staff": t.staff})
    asked = spark.createDataFrame([(1,), (2,), (3,), (5,), (5,), (99,), (None,)], "customer_id long")
    erasure.erase_customers(spark, again, f"{scratch_dir}/b", asked)
    for name, table in after.items():
        assert Counter(table.collect()) == Counter(spark.read.parquet(f"{scratch_dir}/b/{name}.parquet").collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erased_rows_equal_sql(spark, scratch_dir, folder):
    got = erasure.erase_customers(spark, open_tables(spark, data_dir(folder)), f"{scratch_dir}/out")
    assert_same_rows(rows_of_spark(got), rows_of_sql(duck_for(folder), erasure.ERASED_ROWS_SQL))


def _index(films) -> dict:
    """Word and film -> hits in title and description and number of films, letter by letter."""
    hits = {}
    for film_id, *texts in films:
        for place, text in enumerate(texts):
            folded = unicodedata.normalize("NFKC", text or "").lower()
            for word in "".join(c if re.match("L|M|Nd", unicodedata.category(c)) else " " for c in folded).split(" "):
                if word:
                    hits.setdefault((word, film_id), [0, 0])[place] += 1
    films_with = Counter(word for word, _ in hits)
    return {key: (*found, films_with[key[0]]) for key, found in hits.items()}


def test_search_index_equals_a_scan_of_every_letter(spark, scratch_dir):
    films = [(1, "PG-13's Café", "Café cafe CAFÉ"), (2, "ＷＩＤＥ ２ wide", None), (3, "", " x y_z ½"),
             (4, "İstanbul ΣΑΣ", "१२ हिन्दी don’t " + "long " * 5000), (5, "PG-13's Café", "")]
    got = search.write_search_index(spark, tables(spark, {"film": (["film_id", "title", "description"], films)}),
                                    f"{scratch_dir}/small")
    assert {(r.word, r.film_id): (r.title_hits, r.description_hits, r.films) for r in got.collect()} == _index(films)

    t = open_tables(spark, data_dir("odd"))
    stored = t.film.select("film_id", "title", "description").collect()
    got = search.write_search_index(spark, t, f"{scratch_dir}/odd")
    rows = {(r.word, r.film_id): (r.title_hits, r.description_hits, r.films) for r in got.collect()}
    assert rows == _index(map(tuple, stored))
    one = search.films_with_word(spark, f"{scratch_dir}/small", "ＣＡＦÉ")
    assert sorted(r.film_id for r in one.collect()) == [1, 5]
    with pytest.raises(ValueError):
        search.films_with_word(spark, f"{scratch_dir}/small", "two words")


def test_share_still_out_is_the_product_of_the_days():
    # Of four copies one came back on day 0 and two on day 2; one was last seen, still out, on day 1.
    curve = forecast.still_out(np.array([1, 0, 2]), np.array([1, 1, 2]), 4)
    assert np.allclose(curve, [1, 1 - 1 / 4.5, 1 - 1 / 4.5, (1 - 1 / 4.5) * (1 - 2 / 2.5)] + [(1 - 1 / 4.5) * 0.2] * 2)


def test_expected_returns_beat_due_dates_and_know_nothing_later(spark):
    t = open_tables(spark, data_dir("sf0.01"))
    got = forecast.expected_returns_by_store(t).collect()
    due = dict(((s, d), n) for s, d, n in duck_for("sf0.01").execute("""
        SELECT store_id, CAST(timezone('UTC', rental_date + to_days(rental_duration)) AS DATE), count(*)
        FROM (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
        JOIN inventory USING (inventory_id) JOIN film USING (film_id)
        WHERE rental_date < '2025-12-04 00:00:00+00' AND (return_date IS NULL OR return_date >= '2025-12-04 00:00:00+00')
        GROUP BY ALL""").fetchall())
    assert sum(r.actual for r in got) >= 50 and min(r.forecast for r in got) >= 0
    error = sum((r.forecast - r.actual) ** 2 for r in got)
    assert error <= 0.8 * sum((due.get((r.store_id, r.day), 0) - r.actual) ** 2 for r in got)

    late = F.col("return_date") >= F.lit("2025-12-04").cast("timestamp")
    blind = t.rental.where("rental_date < '2025-12-04'").withColumn("return_date", F.when(~late, F.col("return_date")))
    unseen = forecast.expected_returns_by_store(type(t).from_frames(
        {"rental": blind, "inventory": t.inventory, "film": t.film})).collect()
    assert {(r.store_id, r.day): round(r.forecast, 9) for r in unseen} == {
        (r.store_id, r.day): round(r.forecast, 9) for r in got}
    assert {r.actual for r in unseen} == {0}
