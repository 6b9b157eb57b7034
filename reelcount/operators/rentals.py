"""Paths through the rental schema that many queries share.

The order of the joins follows the sizes: rentals are first reduced to what
the query needs (often aggregated per copy or per customer), then joined to
``inventory`` and the dimensions.  A copy is rented a bounded number of
times, so aggregating per ``inventory_id`` first shrinks the largest join
by the number of rentals per copy, and removes the walk-in customer's
rentals from any join keyed by customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcount.functions.time import elapsed_seconds
from reelcount.operators.current import current_rentals_of
from reelcount.sources.tables import Tables


def rental_seconds(rentals: DataFrame, name: str = "secs") -> DataFrame:
    """Adds the rental's length in whole seconds; NULL while the copy is out."""
    return rentals.withColumn(name, elapsed_seconds("rental_date", "return_date"))


def current_with_copy(t: Tables, *cols: str) -> DataFrame:
    """Current rentals whose copy exists, with the copy's film_id and store_id.

    ``cols`` are the rental columns to keep besides the copy's columns.
    """
    rentals = current_rentals_of(t).select("inventory_id", *cols)
    copies = t.inventory.select("inventory_id", "film_id", "store_id")
    return rentals.join(copies, "inventory_id", "inner")


def customer_city(t: Tables) -> DataFrame:
    """(customer_id, city_id) of every patron whose address and city exist."""
    return (t.patron.select("customer_id", "address_id")
            .join(t.address.select("address_id", "city_id"), "address_id", "inner")
            .join(t.city.select("city_id"), "city_id", "inner")
            .select("customer_id", "city_id"))


def seconds_per_copy(t: Tables) -> DataFrame:
    """Per inventory_id with current rentals: summed seconds (NULL if all out)."""
    rentals = rental_seconds(current_rentals_of(t))
    return rentals.groupBy("inventory_id").agg(F.sum("secs").alias("secs"))
