"""The seven reports of the nightly rental job.

Each function takes the table catalog and returns a DataFrame; none runs an
action.  Column names, sort directions and NULL handling are those of the
store's long-standing reports.  Where the plain form of a report is
expensive at scale, the plan aggregates before it joins; the answers are the
same because the sums involved are exact (whole seconds, decimals, counts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcount.functions.flags import flag_is
from reelcount.functions.text import name_matches
from reelcount.functions.time import SECONDS_PER_HOUR, elapsed_seconds
from reelcount.operators.aggregates import agg_conditional_counts, fill_zero
from reelcount.operators.current import current_rentals_of, distinct_pairs, distinct_payments
from reelcount.operators.joins import join_anti, join_fanout_sum, join_lookup, join_semi
from reelcount.operators.ranking import rank_global, rank_per_group, top_k
from reelcount.operators.rentals import customer_city, seconds_per_copy
from reelcount.sources.tables import Tables

REPORT_NAMES = (
    "films_per_category", "top_actors_by_rental_hours", "top_category_by_store_payments",
    "films_not_in_inventory", "top_actors_in_category", "customer_activity_by_city",
    "top_category_per_city",
)


def _hours(secs: str) -> F.Column:
    return F.col(secs) / F.lit(float(SECONDS_PER_HOUR))


def films_per_category(t: Tables) -> DataFrame:
    """Number of films in each category, fewest first.

    Copies of a film_category row count once and only films that exist
    count.  Categories are grouped by id, so two categories sharing a name
    stay apart; empty categories and unknown ids are absent.
    """
    pairs = join_semi(distinct_pairs(t.film_category, "film_id", "category_id"),
                      t.film.select("film_id"), "film_id")
    counts = pairs.groupBy("category_id").agg(F.count("film_id").alias("count_of_films"))
    return (join_lookup(counts, t.category, "category_id", "name")
            .select("name", "count_of_films")
            .orderBy(F.col("count_of_films").asc()))


def top_actors_by_rental_hours(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` actors whose films were out on rental longest, shown ascending.

    Every cast member of a film gets the whole length of each of its
    rentals.  Rentals still out add nothing; an actor whose rentals are all
    out has a NULL total, which ranks lowest for the cut and sorts first for
    display.  Names are looked up after the cut.
    """
    per_copy = seconds_per_copy(t)
    per_film = (per_copy.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id").agg(F.sum("secs").alias("secs")))
    per_actor = (per_film.join(distinct_pairs(t.film_actor, "actor_id", "film_id"), "film_id")
                 .groupBy("actor_id").agg(F.sum("secs").alias("secs")))
    best = top_k(per_actor, "secs", k, tie_breakers=["actor_id"])
    return (join_lookup(best, t.actor, "actor_id", "first_name", "last_name", bounded=True)
            .select("actor_id", "first_name", "last_name",
                    _hours("secs").alias("sum_of_diff_time"))
            .orderBy(F.col("sum_of_diff_time").asc_nulls_first(), "actor_id"))


def top_category_by_store_payments(t: Tables, k: int = 1) -> DataFrame:
    """The category with the largest manager payments weighted by copies held.

    A payment taken by a store's manager belongs to that store; it is
    counted once for every copy the store holds in a category.  So
    ``total(category) = Σ_store paid(store) × copies(store, category)``.  The
    plan sums payments per store and counts copies per (store, category)
    before joining them (the literal join grows with payments × copies).
    """
    paid_by_staff = (distinct_payments(t.payment)
                     .groupBy("staff_id").agg(F.sum("amount").alias("amount")))
    paid = paid_by_staff.join(
        t.store.select("store_id", F.col("manager_staff_id").alias("staff_id")), "staff_id")
    held = (t.inventory.select("store_id", "film_id")
            .join(distinct_pairs(t.film_category, "film_id", "category_id"), "film_id"))
    weighted = join_fanout_sum(paid, held, on="store_id", by="category_id", value="amount")
    best = top_k(weighted, "total", k, tie_breakers=["category_id"])
    return (join_lookup(best, t.category, "category_id", "name", bounded=True)
            .select("name", F.col("total").cast("double").alias("sum_of_amount")))


def films_not_in_inventory(t: Tables) -> DataFrame:
    """Films of which no store holds a copy (anti join, no order)."""
    return join_anti(t.film.select("film_id", "title"),
                     t.inventory.select("film_id"), "film_id")


def top_actors_in_category(t: Tables, category: str = "Children", n: int = 3) -> DataFrame:
    """Actors with the most films in a named category, ranks ≤ n with ties.

    The name matches exactly.  Competition ranking: counts 3, 2, 2, 2, 1
    give four rows.  Names are looked up after ranking.  No order.
    """
    wanted = t.category.where(F.col("name") == F.lit(category)).select("category_id")
    films = join_semi(
        join_semi(distinct_pairs(t.film_category, "film_id", "category_id"), wanted,
                  "category_id"),
        t.film.select("film_id"), "film_id")
    counts = (films.join(distinct_pairs(t.film_actor, "actor_id", "film_id"), "film_id")
              .groupBy("actor_id").agg(F.count("film_id").alias("count")))
    best = rank_global(counts, "count", n, keep_rank=False)
    return (join_lookup(best, t.actor, "actor_id", "first_name", "last_name")
            .select("actor_id", "first_name", "last_name", "count"))


def customer_activity_by_city(t: Tables) -> DataFrame:
    """Active and inactive accounts in every city, fewest inactive first.

    A NULL flag counts as neither.  Cities with no patrons show zeros.
    """
    where = (t.patron.select("customer_id", "address_id", "activebool")
             .join(t.address.select("address_id", "city_id"), "address_id"))
    counts = agg_conditional_counts(where, "city_id", "customer_id", {
        "active_count": flag_is("activebool", True),
        "non_active_count": flag_is("activebool", False),
    })
    return (fill_zero(t.city.select("city_id", "city").join(counts, "city_id", "left"),
                      "active_count", "non_active_count")
            .orderBy(F.col("non_active_count").asc()))


def category_hours_per_city(t: Tables) -> DataFrame:
    """Rental seconds per (city_id, category_id) of the customers' cities.

    Seconds are summed per (customer, copy) first, which collapses the
    walk-in account's many rentals before the join keyed by customer.
    """
    rentals = (current_rentals_of(t)
               .select("customer_id", "inventory_id",
                       elapsed_seconds("rental_date", "return_date").alias("secs"))
               .groupBy("customer_id", "inventory_id").agg(F.sum("secs").alias("secs")))
    per_film = (rentals.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
                .join(customer_city(t), "customer_id")
                .groupBy("city_id", "film_id").agg(F.sum("secs").alias("secs")))
    return (per_film.join(distinct_pairs(t.film_category, "film_id", "category_id"), "film_id")
            .groupBy("city_id", "category_id").agg(F.sum("secs").alias("secs")))


def top_category_per_city(t: Tables, prefix: str = "a", substring: str = "-") -> DataFrame:
    """Per matching city, the categories rented for the most hours, ties kept.

    A city matches when its lower-cased name starts with ``prefix`` or
    contains ``substring``.  Ranking is per city, so the name test is applied
    to the cities before totalling; the answer is the same as filtering the
    ranked rows.  An all-NULL total is 0 before ranking.  Hours descending.
    """
    cities = t.city.select("city_id", "city").where(name_matches("city", prefix, substring))
    totals = (category_hours_per_city(t).join(cities.select("city_id"), "city_id", "left_semi")
              .withColumn("secs", F.coalesce(F.col("secs"), F.lit(0))))
    best = rank_per_group(totals, "city_id", "secs", 1, keep_rank=False)
    return (best.join(cities, "city_id")
            .join(t.category.select("category_id", "name"), "category_id")
            .select("city", "name", _hours("secs").alias("sum_of_diff_time_of_hour"))
            .orderBy(F.col("sum_of_diff_time_of_hour").desc()))


# SQL (DuckDB dialect) stating what each report returns, over the
# tables registered as views under their own names.  Tests compare the
# Spark plans above with these.
CURRENT_RENTALS_CTE = """cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)"""

RENTAL_SECONDS = ("CAST(floor(epoch(r.return_date)) AS BIGINT)"
                  " - CAST(floor(epoch(r.rental_date)) AS BIGINT)")

FILMS_PER_CATEGORY_SQL = """
SELECT c.name, x.count_of_films
FROM (SELECT category_id, count(*) AS count_of_films
      FROM (SELECT DISTINCT film_id, category_id FROM film_category) fc
      WHERE film_id IN (SELECT film_id FROM film)
      GROUP BY category_id) x
JOIN category c USING (category_id)
ORDER BY count_of_films
"""

TOP_ACTORS_BY_RENTAL_HOURS_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
tot AS (
  SELECT fa.actor_id, sum({RENTAL_SECONDS}) AS s
  FROM cur r JOIN inventory i USING (inventory_id)
  JOIN (SELECT DISTINCT actor_id, film_id FROM film_actor) fa ON fa.film_id = i.film_id
  GROUP BY fa.actor_id
  ORDER BY s DESC NULLS LAST, fa.actor_id LIMIT 10)
SELECT actor_id, first_name, last_name, CAST(s AS DOUBLE) / 3600 AS sum_of_diff_time
FROM tot JOIN actor USING (actor_id)
ORDER BY sum_of_diff_time NULLS FIRST
"""

TOP_CATEGORY_BY_STORE_PAYMENTS_SQL = """
WITH paid AS (
  SELECT s.store_id, sum(p.amount) AS paid
  FROM (SELECT DISTINCT * FROM payment) p JOIN store s ON p.staff_id = s.manager_staff_id
  GROUP BY s.store_id),
copies AS (
  SELECT i.store_id, fc.category_id, count(*) AS n
  FROM inventory i JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc USING (film_id)
  GROUP BY i.store_id, fc.category_id),
tot AS (
  SELECT category_id, sum(paid * n) AS total FROM copies JOIN paid USING (store_id)
  GROUP BY category_id ORDER BY total DESC NULLS LAST, category_id LIMIT 1)
SELECT name, CAST(total AS DOUBLE) AS sum_of_amount FROM tot JOIN category USING (category_id)
"""

FILMS_NOT_IN_INVENTORY_SQL = """
SELECT film_id, title FROM film f
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
"""

TOP_ACTORS_IN_CATEGORY_SQL = """
WITH cnt AS (
  SELECT fa.actor_id, count(*) AS n
  FROM (SELECT DISTINCT film_id, category_id FROM film_category) fc
  JOIN category c USING (category_id)
  JOIN (SELECT DISTINCT actor_id, film_id FROM film_actor) fa USING (film_id)
  WHERE c.name = 'Children' AND fc.film_id IN (SELECT film_id FROM film)
  GROUP BY fa.actor_id),
r AS (SELECT *, rank() OVER (ORDER BY n DESC) AS rnk FROM cnt)
SELECT actor_id, first_name, last_name, n AS count FROM r JOIN actor USING (actor_id)
WHERE rnk <= 3
"""

CUSTOMER_ACTIVITY_BY_CITY_SQL = """
SELECT c.city_id, c.city,
       count(p.customer_id) FILTER (WHERE p.activebool) AS active_count,
       count(p.customer_id) FILTER (WHERE NOT p.activebool) AS non_active_count
FROM city c
LEFT JOIN (SELECT p.customer_id, p.activebool, a.city_id
           FROM patron p JOIN address a USING (address_id)) p USING (city_id)
GROUP BY c.city_id, c.city
ORDER BY non_active_count
"""

TOP_CATEGORY_PER_CITY_SQL = f"""
WITH {CURRENT_RENTALS_CTE},
x AS (
  SELECT a.city_id, fc.category_id, {RENTAL_SECONDS} AS s
  FROM cur r JOIN inventory i USING (inventory_id)
  JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = i.film_id
  JOIN patron p ON p.customer_id = r.customer_id
  JOIN address a ON a.address_id = p.address_id
  JOIN city ci ON ci.city_id = a.city_id),
g AS (SELECT city_id, category_id, coalesce(sum(s), 0) AS s FROM x GROUP BY city_id, category_id),
rk AS (SELECT *, rank() OVER (PARTITION BY city_id ORDER BY s DESC) AS rnk FROM g)
SELECT ci.city, c.name, CAST(s AS DOUBLE) / 3600 AS sum_of_diff_time_of_hour
FROM rk JOIN city ci USING (city_id) JOIN category c USING (category_id)
WHERE rnk = 1 AND (starts_with(lower(ci.city), 'a') OR contains(lower(ci.city), '-'))
ORDER BY sum_of_diff_time_of_hour DESC
"""
