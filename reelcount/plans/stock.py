"""Whether stores hold enough copies: when all are out, and when a copy has paid for itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcount.functions.time import MICROS_PER_HOUR, epoch_micros, utc_timestamp
from reelcount.operators.current import current_rentals_of, distinct_payments
from reelcount.operators.sequence import running_sum
from reelcount.plans.intake import CUR
from reelcount.sources.tables import Tables

_MONTH_SECONDS = 30 * 86_400


def film_stockout_hours_by_store(t: Tables, start: str = "2024-01-01 00:00:00",
                                 end: str = "2026-01-01 00:00:00") -> DataFrame:
    """How long all of a store's copies of a film were out at once, in hours.

    Rentals become +1 and -1 at the instants a copy leaves and comes back.
    Summed up per copy, they say when it is out, however many of its rentals
    overlap; these changes, summed up per store and film, say when all are.
    The time in that state is the sum of its ends minus the sum of its starts.
    """
    first, last = utc_timestamp(start), utc_timestamp(end)
    rentals = current_rentals_of(t).where(F.col("inventory_id").isNotNull()).select(
        "inventory_id", F.greatest("rental_date", first).alias("_from"),
        F.least(F.coalesce("return_date", last), last).alias("_to")).where("_from < _to")
    moves = rentals.select("inventory_id", F.explode(F.array(
        F.struct(F.col("_from").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("_to").alias("at"), F.lit(-1).alias("step")))).alias("_m"))

    def changes(events: DataFrame, keys: list[str], full) -> DataFrame:
        """When a running sum of steps reaches ``full`` (+1) and when it falls below it (-1)."""
        summed = events.groupBy(*keys, "at").agg(F.sum("step").alias("step")).where("step != 0")
        level = running_sum(summed, keys, "at", "step", "_level", _MONTH_SECONDS)
        now, before = F.col("_level") >= full, F.col("_level") - F.col("step") >= full
        return level.where(now != before).withColumn("step", F.when(now, 1).otherwise(-1))

    copies = t.inventory.groupBy("store_id", "film_id").agg(F.count(F.lit(1)).alias("copies"))
    out = changes(moves.select("inventory_id", "_m.*"), ["inventory_id"], F.lit(1))
    held = t.inventory.select("inventory_id", "store_id", "film_id").join(copies, ["store_id", "film_id"])
    empty = changes(out.join(held, "inventory_id"), ["store_id", "film_id", "copies"], F.col("copies"))
    micros = (-F.col("step") * (epoch_micros("at") - epoch_micros(first))).cast("decimal(38,0)")
    return empty.groupBy("store_id", "film_id", "copies").agg(
        (F.sum(micros).cast("double") / MICROS_PER_HOUR).alias("stockout_hours"))


def copy_payback_dates(t: Tables) -> DataFrame:
    """When the payments for each copy had added up to what it costs to replace."""
    films = t.film.select("film_id", "replacement_cost")
    copies = t.inventory.join(films, "film_id").select("inventory_id", "replacement_cost")
    paid = distinct_payments(t.payment).where("amount is not null and rental_id is not null")
    amounts = (paid.join(current_rentals_of(t).select("rental_id", "inventory_id"), "rental_id")
               .where(F.col("inventory_id").isNotNull()).groupBy("inventory_id", "payment_date")
               .agg(F.sum("amount").alias("amount")))
    sums = running_sum(amounts, ["inventory_id"], "payment_date", "amount", "_sum", _MONTH_SECONDS)
    enough = F.col("_sum") >= F.round(F.col("replacement_cost").cast("decimal(20,6)"), 2)
    earned = (sums.join(copies, "inventory_id").groupBy("inventory_id")
              .agg(F.sum("amount").alias("_earned"),
                   F.min(F.when(enough, F.col("payment_date"))).alias("paid_back_at")))
    return copies.join(earned, "inventory_id", "left").select(
        "inventory_id", "replacement_cost",
        F.coalesce("_earned", F.lit(0)).cast("decimal(15,2)").alias("earned"), "paid_back_at")


FILM_STOCKOUT_HOURS_BY_STORE_SQL = f"""
WITH {CUR},
o AS (SELECT i.store_id, i.film_id, i.inventory_id,
             greatest(epoch_us(rental_date), epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00')) AS f,
             least(epoch_us(coalesce(return_date, TIMESTAMPTZ '2026-01-01 00:00:00+00')),
                   epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00')) AS u
      FROM cur JOIN inventory i USING (inventory_id)),
r AS (SELECT * FROM o WHERE f < u),
n AS (SELECT store_id, film_id, count(*) AS copies FROM inventory GROUP BY ALL),
edge AS (SELECT DISTINCT store_id, film_id, unnest([f, u]) AS edge_at FROM r),
span AS (SELECT *, lead(edge_at) OVER (PARTITION BY store_id, film_id ORDER BY edge_at) AS until FROM edge),
held AS (SELECT s.store_id, s.film_id, s.edge_at, s.until, count(DISTINCT r.inventory_id) AS gone
         FROM span s JOIN r ON r.store_id = s.store_id AND r.film_id = s.film_id
                           AND r.f <= s.edge_at AND r.u >= s.until GROUP BY ALL)
SELECT store_id, film_id, copies, sum(until - edge_at) / 3600000000.0 AS stockout_hours
FROM held JOIN n USING (store_id, film_id) WHERE gone = copies GROUP BY ALL
"""

COPY_PAYBACK_DATES_SQL = f"""
WITH {CUR},
p AS (SELECT c.inventory_id, p.payment_date, sum(p.amount) AS amount
      FROM (SELECT DISTINCT * FROM payment) p JOIN cur c USING (rental_id)
      WHERE p.amount IS NOT NULL GROUP BY ALL),
s AS (SELECT *, sum(amount) OVER (PARTITION BY inventory_id ORDER BY payment_date) AS total FROM p)
SELECT i.inventory_id, f.replacement_cost, coalesce(sum(s.amount), 0) AS earned,
       min(s.payment_date) FILTER (WHERE s.total >= round(f.replacement_cost, 2)::DECIMAL(18,2)) AS paid_back_at
FROM inventory i JOIN film f USING (film_id) LEFT JOIN s USING (inventory_id) GROUP BY ALL
"""
