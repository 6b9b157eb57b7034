"""Money: payments followed to rentals, copies, films, stores and cities.

Payments arrive with exact copies; rows equal in payment_id are copies, so
de-duplicating on payment_id is exact.  Amounts are ``decimal(5,2)`` and are
summed as decimals (``decimal(15,2)`` results), so totals are exact.
Payments are aggregated per rental_id or per customer_id before they are
joined onward, which both shrinks the joins and removes the walk-in
account's weight from any join keyed by customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcount.functions.time import days_between, month_string, utc_timestamp
from reelcount.operators.current import current_rentals_of, distinct_pairs, distinct_payments
from reelcount.operators.ranking import rank_all
from reelcount.operators.rentals import customer_city
from reelcount.sources.tables import Tables

MONEY = "decimal(15,2)"
AS_OF = "2026-01-01 00:00:00"


def _money(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0)).cast(MONEY)


def _paid_per_rental(t: Tables, *keys: F.Column) -> DataFrame:
    """Per rental_id (and ``keys``): summed non-NULL amounts and payment count."""
    return (distinct_payments(t.payment).where(F.col("rental_id").isNotNull())
            .groupBy("rental_id", *keys)
            .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("payments")))


def _payments_to_copies(paid: DataFrame, t: Tables, *keys: str) -> DataFrame:
    """Follow per-rental payment totals to the current rental's copy (store, film)."""
    rentals = current_rentals_of(t).select("rental_id", "inventory_id")
    return (paid.join(rentals, "rental_id")
            .groupBy("inventory_id", *keys)
            .agg(F.sum("amount").alias("amount"), F.sum("payments").alias("payments"))
            .join(t.inventory.select("inventory_id", "film_id", "store_id"), "inventory_id"))


def revenue_by_category(t: Tables) -> DataFrame:
    """Money paid for rentals of each category's films, each payment followed to its rental.

    A film in two categories gives the full amount to both.
    """
    per_film = (_payments_to_copies(_paid_per_rental(t), t)
                .groupBy("film_id")
                .agg(F.sum("amount").alias("amount"), F.sum("payments").alias("payments")))
    per_category = (per_film.join(distinct_pairs(t.film_category, "film_id", "category_id"),
                                  "film_id")
                    .groupBy("category_id")
                    .agg(F.sum("amount").alias("amount"), F.sum("payments").alias("payments")))
    return (per_category.join(t.category.select("category_id", "name"), "category_id", "left")
            .select("category_id", "name", _money("amount").alias("revenue"), "payments"))


def monthly_revenue_by_store(t: Tables) -> DataFrame:
    """Money taken per store (of the lent copy) and payment month."""
    paid = _paid_per_rental(t, month_string("payment_date").alias("payment_month"))
    return (_payments_to_copies(paid, t, "payment_month")
            .groupBy("store_id", "payment_month")
            .agg(F.sum("amount").alias("amount"), F.sum("payments").alias("payments"))
            .select("store_id", "payment_month", _money("amount").alias("revenue"), "payments"))


def refunds_by_store_month(t: Tables) -> DataFrame:
    """Refunds (negative payments) per store of the lent copy and payment month."""
    refunds = (distinct_payments(t.payment)
               .where((F.col("amount") < 0) & F.col("rental_id").isNotNull())
               .groupBy("rental_id", month_string("payment_date").alias("payment_month"))
               .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("payments")))
    return (_payments_to_copies(refunds, t, "payment_month")
            .groupBy("store_id", "payment_month")
            .agg(F.sum("payments").alias("refunds"), F.sum("amount").alias("amount"))
            .select("store_id", "payment_month", "refunds",
                    (-F.col("amount")).cast(MONEY).alias("refunded")))


def customer_lifetime_value(t: Tables) -> DataFrame:
    """Per patron: rentals, first and last rental, money paid and payments."""
    rentals = (current_rentals_of(t).groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("rentals"),
                    F.min("rental_date").alias("first_rental"),
                    F.max("rental_date").alias("last_rental")))
    paid = (distinct_payments(t.payment).groupBy("customer_id")
            .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("payments")))
    return (t.patron.select("customer_id")
            .join(rentals, "customer_id", "left").join(paid, "customer_id", "left")
            .select("customer_id", F.coalesce("rentals", F.lit(0)).alias("rentals"),
                    "first_rental", "last_rental", _money("amount").alias("total_paid"),
                    F.coalesce("payments", F.lit(0)).alias("payments")))


def rental_payment_reconciliation(t: Tables) -> DataFrame:
    """Per current rental with an existing copy and film: film price versus money paid."""
    rentals = (current_rentals_of(t).select("rental_id", "inventory_id")
               .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
               .join(t.film.select("film_id", "rental_rate"), "film_id"))
    paid = _paid_per_rental(t)
    joined = rentals.join(paid, "rental_id", "left")
    paid_value = F.coalesce(F.col("amount"), F.lit(0)).cast("double")
    return joined.select(
        "rental_id", "rental_rate", paid_value.alias("paid"),
        F.coalesce("payments", F.lit(0)).alias("payments"),
        (paid_value - F.col("rental_rate")).alias("balance"))


def staff_activity_summary(t: Tables) -> DataFrame:
    """Per staff member seen in rentals or payments: work done and stores managed."""
    rentals = (current_rentals_of(t).where(F.col("staff_id").isNotNull())
               .groupBy("staff_id").agg(F.count(F.lit(1)).alias("rentals")))
    paid = (distinct_payments(t.payment).groupBy("staff_id")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount")))
    managed = (t.store.groupBy(F.col("manager_staff_id").alias("staff_id"))
               .agg(F.count(F.lit(1)).alias("managed_stores")))
    return (rentals.join(paid, "staff_id", "full").join(managed, "staff_id", "left")
            .select("staff_id", F.coalesce("rentals", F.lit(0)).alias("rentals"),
                    F.coalesce("payments", F.lit(0)).alias("payments"),
                    _money("amount").alias("amount"),
                    F.coalesce("managed_stores", F.lit(0)).alias("managed_stores")))


def city_revenue_rollup(t: Tables) -> DataFrame:
    """Money paid by each city's customers, with country subtotals and a grand total."""
    per_customer = (distinct_payments(t.payment).where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("payments")))
    places = customer_city(t).join(t.city.select("city_id", "country_id"), "city_id")
    located = per_customer.join(places, "customer_id")
    return (located.rollup("country_id", "city_id")
            .agg(F.sum("amount").alias("amount"), F.sum("payments").alias("payments"))
            .select("country_id", "city_id", _money("amount").alias("revenue"), "payments"))


def film_revenue_ranking(t: Tables) -> DataFrame:
    """Every film reached by a payment, its takings, and its rank (highest first).

    The rank covers all films, so it is computed by ``rank_all`` (range
    partitions ranked locally and shifted) rather than one global window.
    """
    per_film = (_payments_to_copies(_paid_per_rental(t), t)
                .join(t.film.select("film_id", "title"), "film_id")
                .groupBy("film_id", "title")
                .agg(F.sum("amount").alias("amount"), F.sum("payments").alias("payments"))
                .select("film_id", "title", _money("amount").alias("revenue"), "payments"))
    ranked = rank_all(per_film, "revenue")
    return ranked.select("film_id", "title", "revenue", "payments", F.col("rnk").cast("int"))


def customer_rfm_scores(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Recency, frequency and money of each renting customer, scored 1 to 5.

    Scores are ``1 + floor(5 (r - 1) / n)`` where r is the competition rank
    of the measure (ascending; recency descending so recent customers score
    high).  Ranks cover all customers, through ``rank_all``.
    """
    cutoff = utc_timestamp(as_of)
    rentals = (current_rentals_of(t).where(F.col("customer_id").isNotNull())
               .groupBy("customer_id")
               .agg(F.max("rental_date").alias("latest"), F.count(F.lit(1)).alias("frequency")))
    paid = (distinct_payments(t.payment).groupBy("customer_id")
            .agg(F.sum("amount").alias("amount")))
    measures = (rentals.join(paid, "customer_id", "left")
                .select("customer_id", days_between("latest", cutoff).alias("recency_days"),
                        "frequency", _money("amount").alias("monetary")))
    n = measures.select(F.count(F.lit(1))).scalar()

    def score(col: str) -> F.Column:
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(col) - 1) / n)).cast("int")

    r = rank_all(measures, "recency_days", "r_rank", ascending=False)
    f = rank_all(measures.select("customer_id", "frequency"), "frequency", "f_rank",
                 ascending=True)
    m = rank_all(measures.select("customer_id", "monetary"), "monetary", "m_rank",
                 ascending=True)
    return (r.join(f.select("customer_id", "f_rank"), "customer_id")
            .join(m.select("customer_id", "m_rank"), "customer_id")
            .select("customer_id", "recency_days", "frequency", "monetary",
                    score("r_rank").alias("r_score"), score("f_rank").alias("f_score"),
                    score("m_rank").alias("m_score")))


def store_category_revenue(t: Tables) -> DataFrame:
    """Money per lending store and film category, each payment followed to
    its rental's copy; a film in two categories counts for both."""
    per_film = (_payments_to_copies(_paid_per_rental(t), t)
                .groupBy("store_id", "film_id")
                .agg(F.sum("amount").alias("amount"), F.sum("payments").alias("payments")))
    return (per_film.join(distinct_pairs(t.film_category, "film_id", "category_id"), "film_id")
            .groupBy("store_id", "category_id")
            .agg(F.sum("amount").alias("amount"), F.sum("payments").alias("payments"))
            .select("store_id", "category_id", _money("amount").alias("revenue"), "payments"))


def actor_revenue(t: Tables) -> DataFrame:
    """Takings of the films each actor plays in: every cast member is
    credited with the full amount of each payment for the film."""
    per_film = (_payments_to_copies(_paid_per_rental(t), t)
                .groupBy("film_id")
                .agg(F.sum("amount").alias("amount"), F.sum("payments").alias("payments")))
    per_actor = (per_film.join(distinct_pairs(t.film_actor, "actor_id", "film_id"), "film_id")
                 .groupBy("actor_id")
                 .agg(F.sum("amount").alias("amount"), F.sum("payments").alias("payments")))
    return (per_actor.join(t.actor.select("actor_id", "first_name", "last_name"), "actor_id")
            .select("actor_id", "first_name", "last_name", _money("amount").alias("revenue"),
                    "payments"))


def late_fee_payments(t: Tables) -> DataFrame:
    """Rentals paid more than once (a late fee on top of the rental), per
    lending store and month of the first payment: how many such rentals,
    their extra payments and the money those extra payments took.

    Per rental, payments are ordered by (payment_date, payment_id); every
    payment of more than 0 after the first is an extra one.  Refunds are none.
    """
    pays = distinct_payments(t.payment).where(F.col("rental_id").isNotNull())
    paid = F.greatest(F.coalesce("amount", F.lit(0)), F.lit(0))
    per_rental = pays.groupBy("rental_id").agg(
        F.count_if(paid > 0).alias("n"), F.sum(paid).alias("total"),
        F.min(F.struct("payment_date", "payment_id", paid.alias("paid"))).alias("first"))
    late = F.col("n") - (F.col("first.paid") > 0).cast("bigint")
    extra = (per_rental.where(late > 0)
             .select("rental_id", month_string(F.col("first.payment_date")).alias("payment_month"),
                     late.alias("extra_payments"),
                     (F.col("total") - F.col("first.paid")).alias("extra_amount")))
    rentals = current_rentals_of(t).select("rental_id", "inventory_id")
    return (extra.join(rentals, "rental_id")
            .join(t.inventory.select("inventory_id", "store_id"), "inventory_id")
            .groupBy("store_id", "payment_month")
            .agg(F.count(F.lit(1)).alias("rentals"), F.sum("extra_payments").alias("extra_payments"),
                 F.sum("extra_amount").cast(MONEY).alias("extra_amount")))


# SQL (DuckDB dialect) stating what each query returns.
CUR = """cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)"""
PAY = "pay AS (SELECT DISTINCT * FROM payment)"
FC = "(SELECT DISTINCT film_id, category_id FROM film_category)"
UTC_MONTH = "strftime(timezone('UTC', {}), '%Y-%m')"

REVENUE_BY_CATEGORY_SQL = f"""
WITH {CUR}, {PAY}
SELECT fc.category_id, c.name, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(15,2)) AS revenue,
       count(*) AS payments
FROM pay p JOIN cur r USING (rental_id) JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN {FC} fc ON fc.film_id = i.film_id LEFT JOIN category c ON c.category_id = fc.category_id
GROUP BY fc.category_id, c.name
"""

MONTHLY_REVENUE_BY_STORE_SQL = f"""
WITH {CUR}, {PAY}
SELECT i.store_id, {UTC_MONTH.format('p.payment_date')} AS payment_month,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(15,2)) AS revenue, count(*) AS payments
FROM pay p JOIN cur r USING (rental_id) JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY ALL
"""

REFUNDS_BY_STORE_MONTH_SQL = f"""
WITH {CUR}, {PAY}
SELECT i.store_id, {UTC_MONTH.format('p.payment_date')} AS payment_month, count(*) AS refunds,
       CAST(-sum(p.amount) AS DECIMAL(15,2)) AS refunded
FROM pay p JOIN cur r USING (rental_id) JOIN inventory i ON i.inventory_id = r.inventory_id
WHERE p.amount < 0
GROUP BY ALL
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {CUR}, {PAY},
r AS (SELECT customer_id, count(*) AS rentals, min(rental_date) AS first_rental,
             max(rental_date) AS last_rental FROM cur GROUP BY customer_id),
p AS (SELECT customer_id, sum(amount) AS amount, count(*) AS payments FROM pay GROUP BY customer_id)
SELECT c.customer_id, coalesce(r.rentals, 0) AS rentals, r.first_rental, r.last_rental,
       CAST(coalesce(p.amount, 0) AS DECIMAL(15,2)) AS total_paid,
       coalesce(p.payments, 0) AS payments
FROM patron c LEFT JOIN r USING (customer_id) LEFT JOIN p USING (customer_id)
"""

RENTAL_PAYMENT_RECONCILIATION_SQL = f"""
WITH {CUR}, {PAY},
p AS (SELECT rental_id, sum(amount) AS amount, count(*) AS n FROM pay GROUP BY rental_id)
SELECT r.rental_id, f.rental_rate, CAST(coalesce(p.amount, 0) AS DOUBLE) AS paid,
       coalesce(p.n, 0) AS payments, CAST(coalesce(p.amount, 0) AS DOUBLE) - f.rental_rate AS balance
FROM cur r JOIN inventory i USING (inventory_id) JOIN film f ON f.film_id = i.film_id
LEFT JOIN p ON p.rental_id = r.rental_id
"""

STAFF_ACTIVITY_SUMMARY_SQL = f"""
WITH {CUR}, {PAY},
r AS (SELECT staff_id, count(*) AS rentals FROM cur WHERE staff_id IS NOT NULL GROUP BY staff_id),
p AS (SELECT staff_id, count(*) AS payments, sum(amount) AS amount FROM pay GROUP BY staff_id),
m AS (SELECT manager_staff_id AS staff_id, count(*) AS managed_stores FROM store GROUP BY 1)
SELECT coalesce(r.staff_id, p.staff_id) AS staff_id, coalesce(r.rentals, 0) AS rentals,
       coalesce(p.payments, 0) AS payments, CAST(coalesce(p.amount, 0) AS DECIMAL(15,2)) AS amount,
       coalesce(m.managed_stores, 0) AS managed_stores
FROM r FULL JOIN p USING (staff_id) LEFT JOIN m ON m.staff_id = coalesce(r.staff_id, p.staff_id)
"""

CITY_REVENUE_ROLLUP_SQL = f"""
WITH {PAY},
x AS (SELECT ci.country_id, ci.city_id, p.amount
      FROM pay p JOIN patron c ON c.customer_id = p.customer_id
      JOIN address a ON a.address_id = c.address_id JOIN city ci ON ci.city_id = a.city_id)
SELECT country_id, city_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(15,2)) AS revenue,
       count(*) AS payments
FROM x GROUP BY ROLLUP (country_id, city_id)
"""

FILM_REVENUE_RANKING_SQL = f"""
WITH {CUR}, {PAY},
x AS (SELECT f.film_id, f.title, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(15,2)) AS revenue,
             count(*) AS payments
      FROM pay p JOIN cur r USING (rental_id) JOIN inventory i ON i.inventory_id = r.inventory_id
      JOIN film f ON f.film_id = i.film_id GROUP BY ALL)
SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rnk FROM x
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH {CUR}, {PAY},
r AS (SELECT customer_id, max(rental_date) AS latest, count(*) AS frequency
      FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id),
p AS (SELECT customer_id, sum(amount) AS amount FROM pay GROUP BY customer_id),
m AS (SELECT r.customer_id,
             (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(r.latest)) / 86400000000.0
               AS recency_days,
             r.frequency, CAST(coalesce(p.amount, 0) AS DECIMAL(15,2)) AS monetary
      FROM r LEFT JOIN p USING (customer_id)),
n AS (SELECT count(*) AS n FROM m)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM m, n
"""

STORE_CATEGORY_REVENUE_SQL = f"""
WITH {CUR}, {PAY}
SELECT i.store_id, fc.category_id, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(15,2)) AS revenue,
       count(*) AS payments
FROM pay p JOIN cur r USING (rental_id) JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN {FC} fc ON fc.film_id = i.film_id
GROUP BY ALL
"""

ACTOR_REVENUE_SQL = f"""
WITH {CUR}, {PAY}
SELECT a.actor_id, a.first_name, a.last_name,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(15,2)) AS revenue, count(*) AS payments
FROM pay p JOIN cur r USING (rental_id) JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN (SELECT DISTINCT actor_id, film_id FROM film_actor) fa ON fa.film_id = i.film_id
JOIN actor a ON a.actor_id = fa.actor_id
GROUP BY ALL
"""

LATE_FEE_PAYMENTS_SQL = f"""
WITH {CUR}, {PAY},
o AS (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY payment_date, payment_id) AS k
      FROM pay WHERE rental_id IS NOT NULL),
x AS (SELECT rental_id,
             max(CASE WHEN k = 1 THEN {UTC_MONTH.format('payment_date')} END) AS payment_month,
             count(CASE WHEN k > 1 AND amount > 0 THEN 1 END) AS extra_payments,
             sum(CASE WHEN k > 1 AND amount > 0 THEN amount END) AS extra_amount
      FROM o GROUP BY rental_id HAVING extra_payments > 0)
SELECT i.store_id, x.payment_month, count(*) AS rentals, sum(x.extra_payments) AS extra_payments,
       CAST(sum(x.extra_amount) AS DECIMAL(15,2)) AS extra_amount
FROM x JOIN cur r USING (rental_id) JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY ALL
"""
