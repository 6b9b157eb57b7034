"""Reports planned with aggregation before joins equal their literal plans.

Each catalog is made up for the test from a seed: repeated bridge rows and
payments, superseded rental versions, NULL keys and amounts, orphan ids,
unreturned and backwards rentals, and one customer holding a third of the
rentals.  The literal plans join everything first and aggregate last.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fixtures import tables
from oracle import assert_same_rows, rows_of_spark
from reelcount.functions.time import elapsed_seconds
from reelcount.operators.current import current_rentals
from reelcount.plans import reports

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def random_catalog(spark, seed: int):
    rng = random.Random(seed)
    films, actors, cats, stores = range(1, 25), range(1, 12), range(1, 7), range(1, 5)
    cities, customers = range(1, 9), range(1, 30)
    fc = [(rng.choice(list(films) + [99]), rng.choice(list(cats) + [77])) for _ in range(40)]
    fa = [(rng.choice(list(actors) + [55]), rng.choice(films)) for _ in range(60)]
    inv = [(i, rng.choice(films), rng.choice(stores)) for i in range(1, 60)]
    rentals = []
    for rid in range(1, 200):
        start = BASE + dt.timedelta(minutes=rng.randrange(0, 500_000))
        back = None if rng.random() < 0.15 else start + dt.timedelta(
            seconds=rng.randrange(-3600, 900_000), microseconds=rng.randrange(0, 10**6))
        cust = 1 if rng.random() < 0.33 else rng.choice(list(customers) + [None, 404])
        copy = rng.choice([i for i, _, _ in inv] + [None, 999])
        first = (rid, start, copy, cust, None, rng.choice([10, 20, 30]), start)
        rentals.append(first)
        if back is not None:
            final = (rid, start, copy, cust, back, first[5], start + dt.timedelta(days=40))
            rentals.append(final)
            if rng.random() < 0.1:
                rentals.append(final)
    payments = []
    for pid in range(1, 150):
        amount = None if rng.random() < 0.05 else Decimal(rng.randrange(-200, 900)) / 100
        row = (pid, rng.choice(range(1, 200)), rng.choice([10, 20, 30, 40, 11]), amount)
        payments.append(row)
        if rng.random() < 0.1:
            payments.append(row)
    return tables(spark, {
        "category": (["category_id", "name"], [(c, f"C{c % 4}") for c in cats]),
        "film": (["film_id", "title"], [(f, f"T{f}") for f in films]),
        "film_category": (["film_id", "category_id"], fc + fc[:5]),
        "actor": (["actor_id", "first_name", "last_name"],
                  [(a, f"F{a}", f"L{a % 3}") for a in actors]),
        "film_actor": (["actor_id", "film_id"], fa + fa[:5]),
        "store": (["store_id", "manager_staff_id"], [(1, 10), (2, 20), (3, 20), (4, 40)]),
        "inventory": (["inventory_id", "film_id", "store_id"], inv),
        "city": (["city_id", "city"],
                 [(c, rng.choice(["Avon", "alder", "Port-Vale", "Brook", "Ash"]) + str(c % 3))
                  for c in cities]),
        "address": (["address_id", "city_id"],
                    [(a, rng.choice(list(cities) + [None, 88])) for a in range(1, 25)]),
        "patron": (["customer_id", "address_id", "activebool"],
                   [(c, rng.choice(list(range(1, 25)) + [None]),
                     rng.choice([True, False, None])) for c in customers]),
        "rental": (["rental_id", "rental_date", "inventory_id", "customer_id", "return_date",
                    "staff_id", "last_update"], rentals),
        "payment": (["payment_id", "rental_id", "staff_id", "amount"], payments),
    })


SEEDS = [1, 2, 3]


@pytest.mark.parametrize("seed", SEEDS)
def test_stock_weighted_payments_equal_literal_join(spark, seed):
    t = random_catalog(spark, seed)
    literal = (t.payment.dropDuplicates()
               .join(t.store, t.payment.staff_id == t.store.manager_staff_id)
               .join(t.inventory, "store_id")
               .join(t.film_category.select("film_id", "category_id").dropDuplicates(), "film_id")
               .groupBy("category_id").agg(F.sum("amount").alias("total")))
    best = literal.orderBy(F.col("total").desc_nulls_last(), "category_id").limit(1)
    want = (best.join(t.category, "category_id")
            .select("name", F.col("total").cast("double")))
    assert_same_rows(rows_of_spark(reports.top_category_by_store_payments(t)),
                     rows_of_spark(want))


@pytest.mark.parametrize("seed", SEEDS)
def test_actor_hours_equal_literal_join(spark, seed):
    t = random_catalog(spark, seed)
    cur = current_rentals(t.rental)
    literal = (cur.join(t.inventory, "inventory_id")
               .join(t.film_actor.select("actor_id", "film_id").dropDuplicates(), "film_id")
               .groupBy("actor_id")
               .agg(F.sum(elapsed_seconds("rental_date", "return_date")).alias("s")))
    best = literal.orderBy(F.col("s").desc_nulls_last(), "actor_id").limit(10)
    want = best.join(t.actor, "actor_id").select(
        "actor_id", "first_name", "last_name", (F.col("s") / 3600.0))
    assert_same_rows(rows_of_spark(reports.top_actors_by_rental_hours(t)), rows_of_spark(want))


@pytest.mark.parametrize("seed", SEEDS)
def test_city_categories_equal_literal_plan(spark, seed):
    t = random_catalog(spark, seed)
    cur = current_rentals(t.rental)
    joined = (cur.join(t.inventory, "inventory_id")
              .join(t.film_category.select("film_id", "category_id").dropDuplicates(), "film_id")
              .join(t.patron.select("customer_id", "address_id"), "customer_id")
              .join(t.address.select("address_id", "city_id"), "address_id")
              .join(t.city.select("city_id"), "city_id"))
    totals = (joined.groupBy("city_id", "category_id")
              .agg(F.sum(elapsed_seconds("rental_date", "return_date")).alias("s"))
              .fillna(0, ["s"]))
    ranked = totals.withColumn(
        "r", F.rank().over(Window.partitionBy("city_id").orderBy(F.col("s").desc())))
    want = (ranked.where("r = 1").join(t.city, "city_id").join(t.category, "category_id")
            .where(F.lower("city").startswith("a") | F.lower("city").contains("-"))
            .select("city", "name", F.col("s") / 3600.0))
    assert_same_rows(rows_of_spark(reports.top_category_per_city(t)), rows_of_spark(want))


@pytest.mark.parametrize("seed", SEEDS)
def test_activity_counts_equal_two_pass_plan(spark, seed):
    t = random_catalog(spark, seed)
    where = t.patron.join(t.address, "address_id").join(t.city.select("city_id"), "city_id")
    active = where.where(F.col("activebool").cast("int") == 1).groupBy("city_id").count() \
        .withColumnRenamed("count", "a")
    inactive = where.where(F.col("activebool").cast("int") == 0).groupBy("city_id").count() \
        .withColumnRenamed("count", "n")
    want = (t.city.select("city_id", "city").join(active, "city_id", "left")
            .join(inactive, "city_id", "left").fillna(0, ["a", "n"]))
    assert_same_rows(rows_of_spark(reports.customer_activity_by_city(t)), rows_of_spark(want))
