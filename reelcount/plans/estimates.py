"""Approximate answers with stated error bounds.

Sketches merge across partitions, so each of these runs as one partial and
one final aggregation: HyperLogLog++ for distinct counts, Greenwald-Khanna
for quantiles.  Heavy hitters are found with exact counts per film (the
counts combine map-side and the number of films is far below the number of
rentals), which meets any error bound.  Sampling keeps a payment when a
seeded hash of its id falls below the fraction, so the sample does not
depend on partitioning and copies of a payment are kept or dropped together;
it is applied before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcount.functions.time import elapsed_seconds, month_string, SECONDS_PER_HOUR
from reelcount.operators.current import current_rentals_of, distinct_pairs, distinct_payments
from reelcount.operators.rentals import current_with_copy
from reelcount.sources.tables import Tables

HASH_SPACE = 1 << 31


def approx_distinct_customers_by_store_month(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per store and rental month (HyperLogLog++)."""
    rentals = current_with_copy(t, "customer_id", "rental_date")
    return (rentals.groupBy("store_id", month_string("rental_date").alias("rental_month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers")))


def approx_rental_hours_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Per category: returned rentals and approximate 50th, 90th and 99th
    percentile of their length in hours.

    ``percentile_approx`` returns values taken from the data with a rank
    error of at most ``1 / accuracy`` of the group's size.
    """
    rentals = (current_with_copy(t, "rental_date", "return_date")
               .where(F.col("return_date").isNotNull())
               .select("film_id", elapsed_seconds("rental_date", "return_date").alias("secs"))
               .join(distinct_pairs(t.film_category, "film_id", "category_id"), "film_id"))
    q = F.percentile_approx("secs", [0.5, 0.9, 0.99], accuracy)
    hours = float(SECONDS_PER_HOUR)
    return (rentals.groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("rentals"), q.alias("q"))
            .select("category_id", "rentals",
                    (F.col("q")[0] / hours).alias("p50"), (F.col("q")[1] / hours).alias("p90"),
                    (F.col("q")[2] / hours).alias("p99")))


def heavy_hitter_films(t: Tables, phi: float = 0.001) -> DataFrame:
    """Films with more than ``phi`` of all current rentals of existing copies."""
    per_film = current_with_copy(t).groupBy("film_id").agg(F.count(F.lit(1)).alias("est_rentals"))
    total = per_film.select(F.sum("est_rentals")).scalar()
    return per_film.where(F.col("est_rentals") > F.lit(phi) * total)


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose seeded hash of ``key`` falls below ``fraction``.

    Each key is kept with probability ``fraction``, independently of the
    others as far as the hash goes; the same seed keeps the same keys.
    """
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(HASH_SPACE))
    return df.where(bucket < F.lit(int(fraction * HASH_SPACE)))


def sampled_revenue_by_store(t: Tables, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each store's takings estimated from a sample of payments.

    Payments are sampled first; only the sample is de-duplicated and
    followed to its rental and copy.  ``est_revenue`` is the sampled sum
    divided by the fraction.
    """
    sample = distinct_payments(hash_sample(t.payment, "payment_id", fraction, seed))
    paid = (sample.where(F.col("rental_id").isNotNull())
            .select("rental_id", "amount"))
    rentals = current_rentals_of(t).select("rental_id", "inventory_id")
    stores = t.inventory.select("inventory_id", "store_id")
    return (paid.join(rentals, "rental_id").join(stores, "inventory_id")
            .groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("sampled"),
                 (F.coalesce(F.sum("amount"), F.lit(0)).cast("double") / F.lit(fraction))
                 .alias("est_revenue")))
