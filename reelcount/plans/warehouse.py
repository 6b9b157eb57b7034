"""The star schema that analysts query: one fact row per rental and its dimensions.

The six tables of a build are written together and appear together, so that
no reader finds facts of one night beside dimensions of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcount.functions.time import elapsed_hours, utc_day
from reelcount.operators.current import current_rentals_of, distinct_payments
from reelcount.plans.intake import CUR
from reelcount.sources.files import commit_folder
from reelcount.sources.tables import Tables


def film_dimension(t: Tables) -> DataFrame:
    """Films with the names of their language and categories (by category_id)."""
    linked = t.film_category.select("film_id", "category_id").distinct().join(
        t.category.select("category_id", "name"), "category_id")
    categories = linked.groupBy("film_id").agg(
        F.sort_array(F.collect_list(F.struct("category_id", "name"))).alias("_c"))
    languages = t.language.select("language_id", F.trim("name").alias("language"))
    return (t.film.join(languages, "language_id", "left").join(categories, "film_id", "left")
            .select("film_id", "title", "language", "release_year", "length", "rating",
                    "rental_duration", "rental_rate", "replacement_cost",
                    F.coalesce(F.transform("_c", lambda c: c["name"]), F.array()).alias("categories")))


def customer_dimension(t: Tables) -> DataFrame:
    """Accounts with the city and country of their address, NULL where one is missing."""
    cities = t.city.select("city_id", "city", "country_id").join(
        t.country.select("country_id", "country"), "country_id", "left")
    places = t.address.select("address_id", "city_id").join(cities, "city_id")
    return t.patron.join(places, "address_id", "left").select(
        "customer_id", "first_name", "last_name", "email", "activebool", "create_date",
        "city_id", "city", "country")


def store_dimension(t: Tables) -> DataFrame:
    """Stores with their manager's name."""
    managers = t.staff.select(F.col("staff_id").alias("manager_staff_id"),
                              F.concat_ws(" ", "first_name", "last_name").alias("manager"))
    return t.store.join(managers, "manager_staff_id", "left").select(
        "store_id", "manager_staff_id", "manager")


def staff_dimension(t: Tables) -> DataFrame:
    """Staff members; user names and passwords stay in the store database."""
    return t.staff.select("staff_id", "first_name", "last_name", "store_id", "active")


def day_dimension(facts: DataFrame) -> DataFrame:
    """Every day from the first rental to the last."""
    days = facts.agg(F.min("rental_day").alias("a"), F.max("rental_day").alias("b")).where("a is not null")
    return days.select(F.explode(F.sequence("a", "b")).alias("day")).select(
        "day", F.year("day").alias("year"), F.quarter("day").alias("quarter"),
        F.month("day").alias("month"), (F.weekday("day") + 1).alias("weekday"))


def rental_facts(t: Tables) -> DataFrame:
    """One row per current rental.  A key is NULL unless its dimension has it.

    Payments are summed per rental before the join.
    """
    paid = distinct_payments(t.payment).where(F.col("rental_id").isNotNull()).groupBy("rental_id").agg(
        F.sum("amount").alias("_paid"), F.count(F.lit(1)).alias("_payments"))
    films = t.film.select(F.col("film_id").alias("_film"))
    stores = t.store.select(F.col("store_id").alias("_store"))
    copies = (t.inventory.join(films, F.col("film_id") == F.col("_film"), "left")
              .join(stores, F.col("store_id") == F.col("_store"), "left")
              .select("inventory_id", "_film", "_store"))
    customers = customer_dimension(t).select(F.col("customer_id").alias("_customer"), "city_id")
    staff = t.staff.select(F.col("staff_id").alias("_staff"))
    rentals = current_rentals_of(t)
    return (rentals.join(copies, "inventory_id", "left")
            .join(customers, F.col("customer_id") == F.col("_customer"), "left")
            .join(staff, F.col("staff_id") == F.col("_staff"), "left")
            .join(paid, "rental_id", "left")
            .select("rental_id", utc_day("rental_date").alias("rental_day"), F.col("_film").alias("film_id"),
                    F.col("_store").alias("store_id"), F.col("_customer").alias("customer_id"), "city_id",
                    F.col("_staff").alias("staff_id"), elapsed_hours("rental_date", "return_date").alias("hours"),
                    F.coalesce("_paid", F.lit(0)).cast("decimal(15,2)").alias("paid"),
                    F.coalesce("_payments", F.lit(0)).alias("payments")))


def build_warehouse(spark: SparkSession, t: Tables, path: str) -> DataFrame:
    """Write the star schema below ``path`` and return its fact table.

    ``path`` gets the folders ``rental``, ``film``, ``customer``, ``store``, ``staff``
    and ``day`` in one step, once all are complete; an existing ``path`` is refused.
    """
    def write(staging: str) -> None:
        rental_facts(t).write.parquet(f"{staging}/rental")
        facts = spark.read.parquet(f"{staging}/rental")
        for name, table in (("film", film_dimension(t)), ("customer", customer_dimension(t)),
                            ("store", store_dimension(t)), ("staff", staff_dimension(t)),
                            ("day", day_dimension(facts))):
            table.write.parquet(f"{staging}/{name}")

    commit_folder(spark, write, path)
    return spark.read.parquet(f"{path}/rental")


RENTAL_FACTS_SQL = f"""
WITH {CUR},
p AS (SELECT rental_id, sum(amount) AS paid, count(*) AS payments
      FROM (SELECT DISTINCT * FROM payment) GROUP BY rental_id)
SELECT c.rental_id, CAST(timezone('UTC', c.rental_date) AS DATE) AS rental_day, f.film_id, s.store_id,
       k.customer_id, y.city_id, m.staff_id,
       (floor(epoch_us(c.return_date) / 1000000.0) - floor(epoch_us(c.rental_date) / 1000000.0)) / 3600.0 AS hours,
       coalesce(p.paid, 0) AS paid, coalesce(p.payments, 0) AS payments
FROM cur c LEFT JOIN inventory i USING (inventory_id) LEFT JOIN film f ON f.film_id = i.film_id
LEFT JOIN store s ON s.store_id = i.store_id LEFT JOIN patron k ON k.customer_id = c.customer_id
LEFT JOIN address a ON a.address_id = k.address_id LEFT JOIN city y ON y.city_id = a.city_id
LEFT JOIN staff m ON m.staff_id = c.staff_id LEFT JOIN p ON p.rental_id = c.rental_id
"""
