"""The building blocks of the reports, each run on its own over the rental tables.

Every function applies one block (a projection, filter, join, aggregation,
ranking, sort or scalar function) to whole tables as stored, so each block
can be checked and timed apart from the reports that combine them.  Rows are
taken as stored: repeated rows and superseded rental versions included,
except where a block is defined on current rentals or distinct payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcount.functions.flags import flag_is
from reelcount.functions.text import contains, lower, name_matches, starts_with
from reelcount.functions.time import elapsed_hours, epoch_seconds
from reelcount.operators.aggregates import (agg_conditional_counts, agg_count, agg_multi_key,
                                            agg_sum, fill_zero)
from reelcount.operators.current import current_rentals_of, distinct_payments
from reelcount.operators.joins import (join_anti, join_chain, join_fanout_sum, join_inner,
                                       join_left, join_lookup)
from reelcount.operators.ranking import (rank_global, rank_per_group, sort_multi_key,
                                         sort_single_key, top_k)
from reelcount.sources.files import read_csv_folder, sink_csv, sink_csv_sharded
from reelcount.sources.tables import Tables, conform_schema

FILM_HEAD = T.StructType([T.StructField("film_id", T.LongType(), False),
                          T.StructField("title", T.StringType(), True),
                          T.StructField("original_language_id", T.LongType(), True)])


def conform_film_head(t: Tables) -> DataFrame:
    """``film`` given a narrower declared schema: three columns, matched by name.

    Ids keep their 64 bits, since those of a large catalog do not fit an int.
    """
    return conform_schema(t.film, FILM_HEAD)


def csv_round_trip(df: DataFrame, path: str, shards: int | None = None) -> DataFrame:
    """Write ``df`` as headerless CSV (optionally in ``shards`` files) and read it back."""
    if shards:
        sink_csv_sharded(df, path, shards)
    else:
        sink_csv(df, path)
    return read_csv_folder(df.sparkSession, path, df.schema)


def patrons_csv(t: Tables, path: str) -> DataFrame:
    return csv_round_trip(t.patron.select("customer_id", "address_id", "activebool"), path)


def films_csv_sharded(t: Tables, path: str) -> DataFrame:
    return csv_round_trip(t.film.select("film_id", "title"), path, shards=3)


def project_columns(t: Tables) -> DataFrame:
    return t.rental.select("rental_id", "inventory_id", "customer_id")


def derive_column(t: Tables) -> DataFrame:
    return t.city.select("city_id", "city").withColumn("lower_city", lower("city"))


def drop_columns(t: Tables) -> DataFrame:
    return t.inventory.drop("inventory_id", "last_update")


def alias_column(t: Tables) -> DataFrame:
    return t.city.select(F.col("city_id").alias("act_city_id"), "city")


def alias_relation(t: Tables) -> DataFrame:
    f, b = t.film.alias("f"), t.film_category.alias("b")
    return f.join(b, F.col("f.film_id") == F.col("b.film_id")).select("f.film_id", "b.category_id")


def filter_equals(t: Tables, name: str = "Children") -> DataFrame:
    return t.category.where(F.col("name") == F.lit(name)).select("category_id", "name")


def filter_less_than(t: Tables, minutes: int = 60) -> DataFrame:
    """Films shorter than ``minutes`` (a NULL length is never shorter)."""
    return t.film.where(F.col("length") < minutes).select("film_id", "length")


def filter_flag(t: Tables) -> DataFrame:
    return t.patron.where(flag_is("activebool", False)).select("customer_id")


def filter_is_null(t: Tables) -> DataFrame:
    return t.rental.where(F.col("return_date").isNull()).select("rental_id")


def filter_any(t: Tables) -> DataFrame:
    return t.city.where(name_matches("city", "a", "-")).select("city_id", "city")


def fill_nulls(t: Tables) -> DataFrame:
    copies = agg_count(t.inventory, "film_id", "inventory_id", "copies")
    return fill_zero(join_left(t.film.select("film_id"), copies, "film_id"), "copies")


def inner_join(t: Tables) -> DataFrame:
    return join_inner(t.film.select("film_id", "title"),
                      t.film_category.select("film_id", "category_id"), "film_id")


def chain_join(t: Tables) -> DataFrame:
    return join_chain(
        t.rental.select("rental_id", "inventory_id", "customer_id"),
        (t.inventory.select("inventory_id", "film_id"), "inventory_id"),
        (t.film_category.select("film_id", "category_id"), "film_id"),
        (t.patron.select("customer_id", "address_id"), "customer_id"),
        (t.address.select("address_id", "city_id"), "address_id"),
        (t.city.select("city_id"), "city_id"),
    ).select("rental_id", "category_id", "city_id")


def left_join(t: Tables) -> DataFrame:
    return join_left(t.film.select("film_id", "title"),
                     t.inventory.select("film_id", "inventory_id"), "film_id")


def anti_join(t: Tables) -> DataFrame:
    return join_anti(t.city.select("city_id", "city"), t.address.select("city_id"), "city_id")


def fanout_sum(t: Tables) -> DataFrame:
    """Manager payments of each store, summed once per copy of each film it holds."""
    paid = distinct_payments(t.payment).join(
        t.store.select("store_id", F.col("manager_staff_id").alias("staff_id")), "staff_id")
    total = join_fanout_sum(paid, t.inventory.select("store_id", "film_id"), "store_id",
                            "film_id", "amount")
    return total.select("film_id", F.col("total").cast("double").alias("total"))


def lookup_join(t: Tables) -> DataFrame:
    counts = agg_count(t.film_actor, "actor_id", "film_id")
    return join_lookup(counts, t.actor, "actor_id", "first_name", "last_name") \
        .select("actor_id", "first_name", "last_name", "n")


def count_per_key(t: Tables) -> DataFrame:
    return agg_count(t.rental, "customer_id", "return_date", "returned")


def sum_per_key(t: Tables) -> DataFrame:
    return agg_sum(t.payment, "staff_id", "amount").select(
        "staff_id", F.col("total").cast("double").alias("total"))


def sum_per_keys(t: Tables) -> DataFrame:
    joined = t.payment.select("rental_id", "staff_id", "amount").join(
        current_rentals_of(t).select("rental_id", "customer_id"), "rental_id")
    return agg_multi_key(joined, ["customer_id", "staff_id"], "amount").select(
        "customer_id", "staff_id", F.col("total").cast("double").alias("total"))


def conditional_counts(t: Tables) -> DataFrame:
    joined = t.patron.select("customer_id", "address_id", "activebool").join(
        t.address.select("address_id", "city_id"), "address_id")
    return agg_conditional_counts(joined, "city_id", "customer_id", {
        "n_true": flag_is("activebool", True), "n_false": flag_is("activebool", False)})


def global_rank(t: Tables, n: int = 10) -> DataFrame:
    counts = t.film_actor.groupBy("film_id").agg(F.count(F.lit(1)).alias("n"))
    return rank_global(counts, "n", n).select("film_id", "n", F.col("rnk").cast("bigint"))


def group_rank(t: Tables) -> DataFrame:
    counts = (t.film_actor.select("actor_id", "film_id")
              .join(t.film_category.select("film_id", "category_id"), "film_id")
              .groupBy("actor_id", "category_id").agg(F.count(F.lit(1)).alias("n")))
    return rank_per_group(counts, "actor_id", "n", 1).select(
        "actor_id", "category_id", "n", F.col("rnk").cast("bigint"))


def sorted_titles(t: Tables) -> DataFrame:
    return sort_single_key(t.film.select("film_id", "title"), "title", ascending=False)


def sorted_pairs(t: Tables) -> DataFrame:
    return sort_multi_key(t.film_category.select("category_id", "film_id"),
                          "category_id", "film_id")


def top_renters(t: Tables, k: int = 10) -> DataFrame:
    counts = (t.rental.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))
    return top_k(counts, "n", k, ["customer_id"])


def epoch_of_rentals(t: Tables) -> DataFrame:
    return t.rental.select("rental_id", epoch_seconds("rental_date").alias("secs"))


def hours_of_rentals(t: Tables) -> DataFrame:
    return t.rental.select("rental_id",
                           elapsed_hours("rental_date", "return_date").alias("elapsed_hours"))


def lower_titles(t: Tables) -> DataFrame:
    return t.film.select("film_id", lower("title").alias("lower_title"))


def cities_starting_with(t: Tables, prefix: str = "a") -> DataFrame:
    return t.city.select("city_id", starts_with("city", prefix).alias("hit"))


def cities_containing(t: Tables, substring: str = "-") -> DataFrame:
    return t.city.select("city_id", contains("city", substring).alias("hit"))


# SQL (DuckDB dialect) stating what each block returns.
CONFORM_FILM_HEAD_SQL = """SELECT CAST(film_id AS BIGINT) AS film_id, title,
       CAST(original_language_id AS BIGINT) AS original_language_id FROM film"""
PATRONS_CSV_SQL = "SELECT customer_id, address_id, activebool FROM patron"
FILMS_CSV_SHARDED_SQL = "SELECT film_id, CASE WHEN title = '' THEN NULL ELSE title END FROM film"
PROJECT_COLUMNS_SQL = "SELECT rental_id, inventory_id, customer_id FROM rental"
DERIVE_COLUMN_SQL = "SELECT city_id, city, lower(city) AS lower_city FROM city"
DROP_COLUMNS_SQL = "SELECT film_id, store_id FROM inventory"
ALIAS_COLUMN_SQL = "SELECT city_id AS act_city_id, city FROM city"
ALIAS_RELATION_SQL = """SELECT f.film_id, b.category_id
FROM film f JOIN film_category b ON f.film_id = b.film_id"""
FILTER_EQUALS_SQL = "SELECT category_id, name FROM category WHERE name = 'Children'"
FILTER_LESS_THAN_SQL = "SELECT film_id, length FROM film WHERE length < 60"
FILTER_FLAG_SQL = "SELECT customer_id FROM patron WHERE NOT activebool"
FILTER_IS_NULL_SQL = "SELECT rental_id FROM rental WHERE return_date IS NULL"
FILTER_ANY_SQL = """SELECT city_id, city FROM city
WHERE starts_with(lower(city), 'a') OR contains(lower(city), '-')"""
FILL_NULLS_SQL = """SELECT film_id, coalesce(n, 0) AS copies FROM film
LEFT JOIN (SELECT film_id, count(inventory_id) AS n FROM inventory GROUP BY film_id) i
USING (film_id)"""
INNER_JOIN_SQL = """SELECT f.film_id, f.title, fc.category_id
FROM film f JOIN film_category fc ON f.film_id = fc.film_id"""
CHAIN_JOIN_SQL = """SELECT r.rental_id, fc.category_id, ci.city_id
FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film_category fc ON fc.film_id = i.film_id
JOIN patron p ON p.customer_id = r.customer_id JOIN address a ON a.address_id = p.address_id
JOIN city ci ON ci.city_id = a.city_id"""
LEFT_JOIN_SQL = """SELECT f.film_id, f.title, i.inventory_id
FROM film f LEFT JOIN inventory i ON i.film_id = f.film_id"""
ANTI_JOIN_SQL = """SELECT city_id, city FROM city c
WHERE NOT EXISTS (SELECT 1 FROM address a WHERE a.city_id = c.city_id)"""
FANOUT_SUM_SQL = """SELECT i.film_id, CAST(sum(p.paid) AS DOUBLE) AS total FROM inventory i
JOIN (SELECT s.store_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment) x
      JOIN store s ON x.staff_id = s.manager_staff_id GROUP BY s.store_id) p USING (store_id)
GROUP BY i.film_id"""
LOOKUP_JOIN_SQL = """SELECT actor_id, first_name, last_name, n
FROM (SELECT actor_id, count(film_id) AS n FROM film_actor GROUP BY actor_id) t
JOIN actor USING (actor_id)"""
COUNT_PER_KEY_SQL = """SELECT customer_id, count(return_date) AS returned
FROM rental GROUP BY customer_id"""
SUM_PER_KEY_SQL = """SELECT staff_id, CAST(sum(amount) AS DOUBLE) AS total
FROM payment GROUP BY staff_id"""
SUM_PER_KEYS_SQL = """WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER
  (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT c.customer_id, p.staff_id, CAST(sum(p.amount) AS DOUBLE) AS total
FROM payment p JOIN cur c USING (rental_id) GROUP BY c.customer_id, p.staff_id"""
CONDITIONAL_COUNTS_SQL = """SELECT a.city_id,
       count(p.customer_id) FILTER (WHERE p.activebool) AS n_true,
       count(p.customer_id) FILTER (WHERE NOT p.activebool) AS n_false
FROM patron p JOIN address a USING (address_id) GROUP BY a.city_id"""
GLOBAL_RANK_SQL = """SELECT * FROM (
  SELECT film_id, count(*) AS n, CAST(rank() OVER (ORDER BY count(*) DESC) AS BIGINT) AS rnk
  FROM film_actor GROUP BY film_id) WHERE rnk <= 10"""
GROUP_RANK_SQL = """SELECT * FROM (
  SELECT fa.actor_id, fc.category_id, count(*) AS n,
         CAST(rank() OVER (PARTITION BY fa.actor_id ORDER BY count(*) DESC) AS BIGINT) AS rnk
  FROM film_actor fa JOIN film_category fc USING (film_id)
  GROUP BY fa.actor_id, fc.category_id) WHERE rnk = 1"""
SORTED_TITLES_SQL = "SELECT film_id, title FROM film ORDER BY title DESC"
SORTED_PAIRS_SQL = "SELECT category_id, film_id FROM film_category ORDER BY category_id, film_id"
TOP_RENTERS_SQL = """SELECT customer_id, count(*) AS n FROM rental
WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY n DESC, customer_id LIMIT 10"""
EPOCH_OF_RENTALS_SQL = """SELECT rental_id, CAST(floor(epoch(rental_date)) AS BIGINT) AS secs
FROM rental"""
HOURS_OF_RENTALS_SQL = """SELECT rental_id,
  (CAST(floor(epoch(return_date)) AS BIGINT) - CAST(floor(epoch(rental_date)) AS BIGINT))
    / 3600.0 AS elapsed_hours FROM rental"""
LOWER_TITLES_SQL = "SELECT film_id, lower(title) AS lower_title FROM film"
CITIES_STARTING_WITH_SQL = "SELECT city_id, starts_with(city, 'a') AS hit FROM city"
CITIES_CONTAINING_SQL = "SELECT city_id, contains(city, '-') AS hit FROM city"
