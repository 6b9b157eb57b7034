"""History loads in any order, as-of joins, stock-outs and forecasts on made-up rentals."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from fixtures import EPOCH, frame, tables, ts
from reelcount.operators.graph import linked_groups
from reelcount.plans import forecast, history, households, stock, warehouse
from reelcount.sources.files import OutputExists

HOUR = dt.timedelta(hours=1)
RENTAL = ["rental_id", "last_update", "inventory_id", "rental_date", "return_date"]


def feed(seed: int) -> list[tuple]:
    """Versions of rentals in three blocks of ids, some of them repeated."""
    rng = random.Random(seed)
    rows = [(rng.choice([1, 2, 3, 1_000_001, 5_000_000]), EPOCH + HOUR * rng.randrange(50)) for _ in range(90)]
    rows = [(i, at, (i + at.hour) % 7 or None, EPOCH, None) for i, at in rows]
    return rows + rows[:10]


@pytest.mark.parametrize("seed", [1, 2])
def test_history_is_the_same_for_any_split_and_order(spark, scratch_dir, seed):
    rows = feed(seed)
    whole = history.rental_history_intervals(tables(spark, {"rental": (RENTAL, rows)}))
    want = Counter(map(tuple, whole.collect()))
    assert max(want.values()) == 1 and len(want) == len({r[:2] for r in rows})
    random.Random(seed).shuffle(rows)
    for part in (rows[:40], rows[20:70], [], rows[60:], rows[:40]):
        history.load_history(spark, frame(spark, "rental", RENTAL, part), scratch_dir)
    assert Counter(map(tuple, history.read_history(spark, scratch_dir).collect())) == want


def test_a_load_rewrites_only_the_blocks_it_touches(spark, scratch_dir):
    history.load_history(spark, frame(spark, "rental", RENTAL, feed(1)), scratch_dir)
    before = set(history.read_history(spark, scratch_dir).inputFiles())
    history.load_history(spark, frame(spark, "rental", RENTAL, [(2, EPOCH, None, EPOCH, None)]), scratch_dir)
    after = set(history.read_history(spark, scratch_dir).inputFiles())
    assert {f.split("block=")[1][0] for f in before & after} == {"1", "5"}
    assert history.read_history(spark, f"{scratch_dir}/none").collect() == []


def test_payments_take_the_version_of_their_time(spark):
    rows = feed(3)
    paid = [(i, random.Random(i).choice([1, 2, 3, 77, None]), EPOCH + HOUR * (i % 60) / 2) for i in range(120)]
    got = history.payments_with_rental_version(tables(spark, {
        "rental": (RENTAL, rows), "payment": (["payment_id", "rental_id", "payment_date"], paid + paid[:5])}))
    want = Counter()
    for i, rental, at in paid:
        known = max((r[1:3] for r in rows if r[0] == rental and r[1] <= at), default=(None, None))
        want[(i, rental, at, *known)] += 1
    utc = dt.timezone.utc
    assert Counter((r.payment_id, r.rental_id, r.payment_date.astimezone(utc),
                    r.version_from and r.version_from.astimezone(utc), r.inventory_id)
                   for r in got.collect()) == want


def test_stockouts_equal_a_count_of_every_hour(spark):
    rng = random.Random(4)
    copies = [(i, i % 4, i % 2) for i in range(1, 15)]
    rentals = []
    for i in range(200):
        start = EPOCH + HOUR * rng.randrange(300)
        back = None if rng.random() < 0.03 else start + HOUR * rng.randrange(-3, 60)
        rentals.append((i, EPOCH, rng.choice([c[0] for c in copies] + [None, 99]), start, back))
    t = tables(spark, {"rental": (RENTAL, rentals),
                       "inventory": (["inventory_id", "film_id", "store_id"], copies)})
    out = defaultdict(set)
    for _, _, copy, start, back in rentals:
        for h in range(10, 250):
            if start <= EPOCH + HOUR * h and (back is None or back > EPOCH + HOUR * h):
                out[h].add(copy)
    want = Counter()
    for group in {c[1:] for c in copies}:
        own = {c[0] for c in copies if c[1:] == group}
        want[group[::-1] + (len(own),)] = sum(own <= out[h] for h in range(10, 250))
    got = stock.film_stockout_hours_by_store(t, "2020-01-01 10:00:00", "2020-01-11 10:00:00")
    assert {tuple(r)[:3]: r.stockout_hours for r in got.collect()} == {k: float(n) for k, n in want.items() if n}


def test_a_copy_pays_back_once_its_payments_reach_the_cost(spark):
    d = Decimal
    t = tables(spark, {
        "film": (["film_id", "replacement_cost"], [(1, 19.99)]),
        "inventory": (["inventory_id", "film_id"], [(1, 1), (2, 1), (3, 9)]),
        "rental": (RENTAL, [(1, EPOCH, 1, EPOCH, None)]),
        "payment": (["payment_id", "rental_id", "amount", "payment_date"], [
            (1, 1, d("10.00"), ts("2020-01-02 00:00:00")), (2, 1, None, ts("2020-01-02 00:00:00")),
            (3, 1, d("9.99"), ts("2020-01-03 00:00:00")), (4, 1, d("-5.00"), ts("2020-01-04 00:00:00"))])})
    assert sorted((r.inventory_id, r.earned, r.paid_back_at and r.paid_back_at.day)
                  for r in stock.copy_payback_dates(t).collect()) == [(1, d("14.99"), 3), (2, d("0.00"), None)]


def test_forecast_follows_the_week_and_ignores_later_rentals(spark):
    start = ts("2025-06-02 12:00:00")
    days = [start + dt.timedelta(days=d) for d in range(220)]
    rows = [(1, EPOCH, 1, day, None) for day in days for _ in range(9 if day.weekday() == 5 else 2)]
    rows = [(i, *r[1:]) for i, r in enumerate(rows)]
    copies = (["inventory_id", "store_id"], [(1, 7), (2, 8)])
    past = [r for r in rows if r[3] < ts("2025-12-04 00:00:00")]
    full, cut = ({(r.store_id, r.day): (r.forecast, r.actual) for r in forecast.daily_rental_forecast_by_store(
        tables(spark, {"rental": (RENTAL, x), "inventory": copies})).collect()} for x in (rows, past))
    assert len(full) == 56
    for (store, day), (expected, actual) in full.items():
        assert expected == cut[store, day][0]
        assert actual == (0 if store == 8 else 9 if day.weekday() == 5 else 2)
        assert abs(expected - actual) < 0.2


def test_forecast_of_short_histories():
    assert forecast.seasonal_forecast(np.zeros(0), 3).tolist() == [0, 0, 0]
    assert forecast.seasonal_forecast(np.array([1.0, 3.0]), 2).tolist() == [2, 2]


def test_a_long_chain_of_accounts_is_one_household(spark):
    n = 3000
    people = [(i, i // 2, f" {(i + 1) // 2}@Example.org" if i % 3 else f"{(i + 1) // 2}@example.ORG ") for i in range(n)]
    t = tables(spark, {"patron": (["customer_id", "address_id", "email"],
                                  people + [(n, None, " "), (n + 1, None, None)])})
    got = {r.customer_id: (r.household_id, r.members) for r in households.customer_household_groups(t).collect()}
    assert got == {i: (0, n) for i in range(n)} | {n: (n, 1), n + 1: (n + 1, 1)}


def test_linked_groups_of_no_links(spark):
    assert linked_groups(spark.createDataFrame([(4, 4)], "a long, b long"), "a", "b").collect() == []


def test_warehouse_keys_never_dangle(spark, scratch_dir):
    t = tables(spark, {
        "rental": (["rental_id", "inventory_id", "customer_id", "staff_id", "rental_date"],
                   [(1, 1, 1, 1, EPOCH), (2, 2, 2, 2, EPOCH + HOUR * 80), (3, 9, None, None, EPOCH)]),
        "payment": (["payment_id", "rental_id", "amount"], [(1, 1, None), (2, 1, Decimal("2.50")), (3, None, None)]),
        "inventory": (["inventory_id", "film_id", "store_id"], [(1, 1, 1), (2, 8, 8)]),
        "film": (["film_id", "language_id"], [(1, 1)]), "language": (["language_id", "name"], [(1, "English   ")]),
        "film_category": (["film_id", "category_id"], [(1, 2), (1, 1), (1, 2), (1, 7)]),
        "category": (["category_id", "name"], [(1, "Z"), (2, "A")]),
        "patron": (["customer_id", "address_id"], [(1, 1), (2, 2)]),
        "address": (["address_id", "city_id"], [(1, 1), (2, 9)]), "city": (["city_id", "country_id"], [(1, 5)]),
        "country": ([], []), "store": (["store_id"], [(1,)]), "staff": (["staff_id", "password"], [(1, "made-up")])})
    facts = warehouse.build_warehouse(spark, t, f"{scratch_dir}/one")
    keys = ("film_id", "store_id", "customer_id", "city_id", "staff_id", "paid", "payments")
    assert {r.rental_id: tuple(r[k] for k in keys) for r in facts.collect()} == {
        1: (1, 1, 1, 1, 1, Decimal("2.50"), 2), 2: (None, None, 2, None, None, 0, 0),
        3: (None, None, None, None, None, 0, 0)}
    read = {n: spark.read.parquet(f"{scratch_dir}/one/{n}") for n in ("film", "customer", "staff", "store", "day")}
    assert [tuple(r) for r in read["film"].select("language", "categories").collect()] == [("English", ["Z", "A"])]
    assert "password" not in read["staff"].columns and read["day"].count() == 4
    assert read["customer"].count() == 2 and read["store"].count() == 1
    with pytest.raises(OutputExists):
        warehouse.build_warehouse(spark, t, f"{scratch_dir}/one")
