"""Films, casts, copies and places: what the stores hold and how it is rented.

Bridge tables (film_actor, film_category) carry exact copies of rows; each
query reduces them to distinct pairs first.  Rankings with a small bound
(top 3, top 5, top 10 ranks) use ``rank() <= n`` so that Spark limits each
partition's rows before the shuffle that ranks them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcount.functions.text import normalize_email, normalize_title
from reelcount.functions.time import utc_timestamp
from reelcount.operators.current import current_rentals_of, distinct_pairs
from reelcount.operators.joins import join_anti, join_semi
from reelcount.operators.ranking import rank_global, rank_per_group
from reelcount.operators.rentals import current_with_copy, customer_city
from reelcount.sources.tables import Tables

AS_OF = "2026-01-01 00:00:00"


def film_copy_counts(t: Tables) -> DataFrame:
    """Copies held of every film, 0 when none."""
    copies = t.inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    return (t.film.select("film_id").join(copies, "film_id", "left")
            .select("film_id", F.coalesce("copies", F.lit(0)).alias("copies")))


def films_by_cast_size_rank(t: Tables, n: int = 10) -> DataFrame:
    """Films with the largest casts: every film of rank ≤ n, ties kept."""
    sizes = (distinct_pairs(t.film_actor, "film_id", "actor_id")
             .groupBy("film_id").agg(F.count(F.lit(1)).alias("cast_size")))
    ranked = rank_global(sizes, "cast_size", n)
    return ranked.select("film_id", "cast_size", F.col("rnk").cast("int"))


def actor_filmography_counts(t: Tables) -> DataFrame:
    """Distinct films per actor, for actors listed in both film_actor and actor."""
    films = (distinct_pairs(t.film_actor, "actor_id", "film_id")
             .groupBy("actor_id").agg(F.count(F.lit(1)).alias("films")))
    return (films.join(t.actor.select("actor_id", "first_name", "last_name"), "actor_id")
            .select("actor_id", "first_name", "last_name", "films"))


def actor_top_category(t: Tables) -> DataFrame:
    """Per actor, the categories of most of their films, ties kept."""
    pairs = (distinct_pairs(t.film_actor, "actor_id", "film_id")
             .join(distinct_pairs(t.film_category, "film_id", "category_id"), "film_id")
             .groupBy("actor_id", "category_id").agg(F.count(F.lit(1)).alias("n")))
    return rank_per_group(pairs, "actor_id", "n", 1, keep_rank=False)


def _rentals_per_film(t: Tables) -> DataFrame:
    return current_with_copy(t).groupBy("film_id").agg(F.count(F.lit(1)).alias("rentals"))


def film_popularity_by_category(t: Tables, n: int = 5) -> DataFrame:
    """The ``n`` most rented films of each category (ranks ≤ n, ties kept, unrented as 0)."""
    members = join_semi(distinct_pairs(t.film_category, "film_id", "category_id"),
                        t.film.select("film_id"), "film_id")
    counted = (members.join(_rentals_per_film(t), "film_id", "left")
               .withColumn("rentals", F.coalesce("rentals", F.lit(0))))
    ranked = rank_per_group(counted, "category_id", "rentals", n)
    return (ranked.join(t.film.select("film_id", "title"), "film_id")
            .select("category_id", "film_id", "title", "rentals", F.col("rnk").cast("int")))


def stocked_never_rented_films(t: Tables) -> DataFrame:
    """Films with at least one copy and no current rental of any copy."""
    copies = t.inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    rented = current_with_copy(t).select("film_id")
    return (join_anti(t.film.select("film_id", "title").join(copies, "film_id"), rented, "film_id")
            .select("film_id", "title", "copies"))


def film_availability_by_store(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Copies of each film on the shelf in each store at ``as_of``."""
    at = utc_timestamp(as_of)
    out = (current_rentals_of(t)
           .where((F.col("rental_date") <= at)
                  & (F.col("return_date").isNull() | (F.col("return_date") > at)))
           .select("inventory_id").distinct().withColumn("_out", F.lit(1)))
    copies = join_semi(t.inventory.select("inventory_id", "store_id", "film_id"),
                       t.film.select("film_id"), "film_id")
    return (copies.join(out, "inventory_id", "left")
            .groupBy("store_id", "film_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.count("_out").alias("out"))
            .withColumn("available", F.col("copies") - F.col("out")))


def rating_mix_by_store(t: Tables) -> DataFrame:
    """Copies per store and film rating as stored (NULL is its own group)."""
    return (t.inventory.select("store_id", "film_id")
            .join(t.film.select("film_id", "rating"), "film_id")
            .groupBy("store_id", "rating").agg(F.count(F.lit(1)).alias("copies")))


def top_films_per_city(t: Tables, n: int = 3) -> DataFrame:
    """The ``n`` films most rented by each city's customers, ranks ≤ n with ties.

    Rentals are counted per (customer, copy) before the join keyed by
    customer, so the walk-in account arrives as one row per copy.
    """
    per_copy = (current_rentals_of(t).groupBy("customer_id", "inventory_id")
                .agg(F.count(F.lit(1)).alias("n")))
    per_film = (per_copy.join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
                .join(t.film.select("film_id"), "film_id", "left_semi")
                .groupBy("customer_id", "film_id").agg(F.sum("n").alias("n")))
    per_city = (per_film.join(customer_city(t), "customer_id")
                .groupBy("city_id", "film_id").agg(F.sum("n").alias("rentals")))
    ranked = rank_per_group(per_city, "city_id", "rentals", n)
    return (ranked.join(t.film.select("film_id", "title"), "film_id")
            .select("city_id", "film_id", "title", "rentals", F.col("rnk").cast("int")))


def duplicate_titles_normalized(t: Tables) -> DataFrame:
    """Films whose titles agree once case and white space are ignored (NFKC)."""
    films = t.film.select("film_id", normalize_title("title").alias("title_norm"))
    return (films.groupBy("title_norm")
            .agg(F.count(F.lit(1)).alias("films"),
                 F.sort_array(F.collect_list("film_id")).alias("film_ids"))
            .where(F.col("films") >= 2))


def shared_email_customers(t: Tables) -> DataFrame:
    """Email addresses (trimmed, lower-cased) held by two or more accounts."""
    accounts = (t.patron.select("customer_id", normalize_email("email").alias("email_norm"))
                .where(F.col("email_norm").isNotNull()))
    return (accounts.groupBy("email_norm")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
            .where(F.col("customers") >= 2))


def cities_without_addresses(t: Tables) -> DataFrame:
    """Cities that no address lies in."""
    return join_anti(t.city.select("city_id", "city"), t.address.select("city_id"), "city_id")


# SQL (DuckDB dialect) stating what each query returns.
CUR = """cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)"""
FC = "(SELECT DISTINCT film_id, category_id FROM film_category)"
FA = "(SELECT DISTINCT actor_id, film_id FROM film_actor)"

FILM_COPY_COUNTS_SQL = """
SELECT f.film_id, count(i.inventory_id) AS copies
FROM film f LEFT JOIN inventory i USING (film_id) GROUP BY f.film_id
"""

FILMS_BY_CAST_SIZE_RANK_SQL = f"""
SELECT film_id, cast_size, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT film_id, count(*) AS cast_size, rank() OVER (ORDER BY count(*) DESC) AS rnk
  FROM {FA} GROUP BY film_id) WHERE rnk <= 10
"""

ACTOR_FILMOGRAPHY_COUNTS_SQL = f"""
SELECT a.actor_id, a.first_name, a.last_name, count(*) AS films
FROM {FA} fa JOIN actor a USING (actor_id) GROUP BY ALL
"""

ACTOR_TOP_CATEGORY_SQL = f"""
SELECT actor_id, category_id, n FROM (
  SELECT fa.actor_id, fc.category_id, count(*) AS n
  FROM {FA} fa JOIN {FC} fc USING (film_id) GROUP BY ALL)
QUALIFY rank() OVER (PARTITION BY actor_id ORDER BY n DESC) = 1
"""

FILM_POPULARITY_BY_CATEGORY_SQL = f"""
WITH {CUR},
r AS (SELECT i.film_id, count(*) AS n FROM cur JOIN inventory i USING (inventory_id) GROUP BY ALL),
x AS (SELECT fc.category_id, f.film_id, f.title, coalesce(r.n, 0) AS rentals,
             rank() OVER (PARTITION BY fc.category_id ORDER BY coalesce(r.n, 0) DESC) AS rnk
      FROM {FC} fc JOIN film f USING (film_id) LEFT JOIN r USING (film_id))
SELECT category_id, film_id, title, rentals, CAST(rnk AS INTEGER) AS rnk FROM x WHERE rnk <= 5
"""

STOCKED_NEVER_RENTED_FILMS_SQL = f"""
WITH {CUR},
rented AS (SELECT DISTINCT i.film_id FROM cur JOIN inventory i USING (inventory_id))
SELECT f.film_id, f.title, count(*) AS copies
FROM film f JOIN inventory i USING (film_id)
WHERE f.film_id NOT IN (SELECT film_id FROM rented)
GROUP BY ALL
"""

FILM_AVAILABILITY_BY_STORE_SQL = f"""
WITH {CUR},
out_copies AS (SELECT DISTINCT inventory_id FROM cur
               WHERE rental_date <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
                 AND (return_date IS NULL OR return_date > TIMESTAMPTZ '2026-01-01 00:00:00+00'))
SELECT i.store_id, i.film_id, count(*) AS copies, count(o.inventory_id) AS out,
       count(*) - count(o.inventory_id) AS available
FROM inventory i JOIN film f USING (film_id) LEFT JOIN out_copies o USING (inventory_id)
GROUP BY ALL
"""

RATING_MIX_BY_STORE_SQL = """
SELECT i.store_id, f.rating, count(*) AS copies
FROM inventory i JOIN film f USING (film_id) GROUP BY ALL
"""

TOP_FILMS_PER_CITY_SQL = f"""
WITH {CUR},
c AS (SELECT a.city_id, i.film_id, count(*) AS rentals
      FROM cur r JOIN inventory i USING (inventory_id) JOIN film f ON f.film_id = i.film_id
      JOIN patron p ON p.customer_id = r.customer_id JOIN address a ON a.address_id = p.address_id
      JOIN city ci ON ci.city_id = a.city_id
      GROUP BY ALL),
x AS (SELECT *, rank() OVER (PARTITION BY city_id ORDER BY rentals DESC) AS rnk FROM c)
SELECT city_id, film_id, f.title, rentals, CAST(rnk AS INTEGER) AS rnk
FROM x JOIN film f USING (film_id) WHERE rnk <= 3
"""

CITIES_WITHOUT_ADDRESSES_SQL = """
SELECT city_id, city FROM city c
WHERE NOT EXISTS (SELECT 1 FROM address a WHERE a.city_id = c.city_id)
"""

SHARED_EMAIL_CUSTOMERS_SQL = r"""
SELECT email_norm, count(*) AS customers, list_sort(list(customer_id)) AS customer_ids
FROM (SELECT customer_id,
             lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm FROM patron)
WHERE email_norm IS NOT NULL AND email_norm <> ''
GROUP BY email_norm HAVING count(*) >= 2
"""
