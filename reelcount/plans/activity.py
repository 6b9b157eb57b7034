"""Rental activity: lengths, counts, calendars, overdue and repeat rentals.

Every query starts from current rentals (the latest row of each rental_id
in the change feed).  Aggregations are keyed by store, month, day or
customer and combine partially before their shuffle; windows keyed by
customer go through the bucketed operators of ``operators.sequence`` so
that the walk-in account does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcount.functions.time import (SECONDS_PER_HOUR, days_between, elapsed_seconds,
                                      hours_between, month_string, plus_days, utc_day,
                                      utc_timestamp)
from reelcount.operators.current import current_rentals_of, distinct_pairs
from reelcount.operators.joins import join_anti
from reelcount.operators.quantiles import exact_median
from reelcount.operators.ranking import rank_per_group, top_k
from reelcount.operators.rentals import current_with_copy
from reelcount.operators.sequence import with_previous
from reelcount.sources.tables import Tables

AS_OF = "2026-01-01 00:00:00"
CALENDAR_START = "2024-01-01"
CALENDAR_END = "2025-12-31"


def rental_elapsed_hours(t: Tables) -> DataFrame:
    """Hours each current rental lasted, each end floored to the second; NULL while out."""
    return current_rentals_of(t).select(
        "rental_id",
        (elapsed_seconds("rental_date", "return_date") / F.lit(float(SECONDS_PER_HOUR)))
        .alias("elapsed_hours"))


def customer_returned_counts(t: Tables) -> DataFrame:
    """Per customer: current rentals made and those returned."""
    return (current_rentals_of(t).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("rentals"), F.count("return_date").alias("returned")))


def top_customers_by_rentals(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most current rentals (ties at the cut by id)."""
    counts = (current_rentals_of(t).where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))
    return top_k(counts, "n", k, tie_breakers=["customer_id"])


def customer_rental_gaps(t: Tables) -> DataFrame:
    """Hours between each rental and the same customer's previous one.

    Rentals of a customer are ordered by (rental_date, rental_id).
    """
    rentals = (current_rentals_of(t).where(F.col("customer_id").isNotNull())
               .select("rental_id", "customer_id", "rental_date"))
    prev = with_previous(rentals, "customer_id", "rental_date", "rental_id",
                         ["rental_id", "rental_date"])
    return prev.select("rental_id", "customer_id", "rental_date", "prev_rental_id",
                       hours_between("prev_rental_date", "rental_date").alias("gap_hours"))


def weekday_hour_rental_heatmap(t: Tables) -> DataFrame:
    """Current rentals per ISO weekday (1 Monday) and UTC hour, all 168 cells."""
    counts = (current_rentals_of(t)
              .select((F.weekday("rental_date") + 1).alias("weekday"),
                      F.hour("rental_date").alias("hour"))
              .groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("rentals")))
    cells = t.rental.sparkSession.range(7 * 24).select(
        (F.col("id") / 24 + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour"))
    return (cells.join(counts, ["weekday", "hour"], "left")
            .select("weekday", "hour", F.coalesce("rentals", F.lit(0)).alias("rentals")))


def monthly_rentals_by_store(t: Tables) -> DataFrame:
    """Per store and rental month: rentals, distinct customers and returns."""
    rentals = current_with_copy(t, "customer_id", "rental_date", "return_date")
    return (rentals.groupBy("store_id", month_string("rental_date").alias("rental_month"))
            .agg(F.count(F.lit(1)).alias("rentals"),
                 F.countDistinct("customer_id").alias("customers"),
                 F.count("return_date").alias("returned")))


def _month_index(ts: str) -> F.Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def monthly_retention_cohorts(t: Tables) -> DataFrame:
    """Customers by month of first rental, and how many rent in each later month.

    Activity is reduced to distinct (customer, month) pairs first, so every
    later step sees at most one row per customer and month.
    """
    active = (current_rentals_of(t).where(F.col("customer_id").isNotNull())
              .select("customer_id", _month_index("rental_date").alias("m"))
              .distinct())
    first = active.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    sized = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (active.join(first, "customer_id")
              .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active")))
    label = F.format_string("%04d-%02d", (F.col("cohort") / 12).cast("int"),
                            (F.col("cohort") % 12 + 1).cast("int"))
    return (counts.join(sized, "cohort")
            .select(label.alias("cohort_month"), F.col("months_since").cast("int"),
                    "cohort_size", "active"))


def customer_churn_by_cohort_month(t: Tables) -> DataFrame:
    """Share of each first-rental cohort still renting after n months.

    A customer is still renting after n months with any rental in the n-th
    month after their first one or later.  So only each customer's first and
    last month count; customers are summed per pair of them, and the few
    pairs are spread over the months.
    """
    months = (current_rentals_of(t).where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.min(_month_index("rental_date")).alias("cohort"),
                                          F.max(_month_index("rental_date")).alias("last")))
    spans = months.groupBy("cohort", "last").agg(F.count(F.lit(1)).alias("customers"))
    latest = F.max("last").over(Window.partitionBy())
    rows = (spans.withColumn("latest", latest)
            .select("*", F.explode(F.sequence(F.lit(0), (F.col("latest") - F.col("cohort")).cast("int")))
                    .alias("months_since")))
    still = F.when(F.col("cohort") + F.col("months_since") <= F.col("last"), F.col("customers"))
    label = F.format_string("%04d-%02d", (F.col("cohort") / 12).cast("int"),
                            (F.col("cohort") % 12 + 1).cast("int"))
    return (rows.groupBy("cohort", "months_since")
            .agg(F.sum("customers").alias("cohort_size"),
                 F.coalesce(F.sum(still), F.lit(0)).alias("still_renting"))
            .select(label.alias("cohort_month"), "months_since", "cohort_size", "still_renting",
                    (F.col("still_renting") / F.col("cohort_size")).alias("share")))


def overlapping_copy_rentals(t: Tables, bucket_days: int = 30) -> DataFrame:
    """Pairs of rentals that have one copy out at the same time.

    Rentals of a copy meet in buckets of ``bucket_days``: a pair is reported
    from the bucket in which its overlap starts, so it appears once.  A
    rental that is still out reaches up to the copy's latest rental.
    """
    out = (current_rentals_of(t).where(
        F.col("inventory_id").isNotNull()
        & (F.col("return_date").isNull() | (F.col("return_date") > F.col("rental_date"))))
        .select("inventory_id", "rental_id", "rental_date", "return_date"))

    def bucket(time: str | Column) -> Column:
        return F.floor(F.unix_micros(time) / F.lit(bucket_days * 86_400_000_000)).cast("int")

    latest = out.groupBy("inventory_id").agg(F.max("rental_date").alias("_latest"))
    last = F.least(F.col("_latest"), F.coalesce("return_date", "_latest"))
    spread = out.join(latest, "inventory_id").select(
        *out.columns, F.explode(F.sequence(bucket("rental_date"), F.greatest(
            bucket("rental_date"), bucket(last)))).alias("_b"))
    a, b = (spread.select("inventory_id", "_b", F.col("rental_id").alias(f"rental_{x}"),
                          F.col("rental_date").alias(f"_from_{x}"), F.col("return_date").alias(f"_to_{x}"))
            for x in "ab")
    start, end = F.greatest("_from_a", "_from_b"), F.least("_to_a", "_to_b")
    return (a.join(b, ["inventory_id", "_b"])
            .where((F.col("rental_a") < F.col("rental_b")) & (end.isNull() | (start < end))
                   & (bucket(start) == F.col("_b")))
            .select("inventory_id", "rental_a", "rental_b", start.alias("overlap_start"),
                    end.alias("overlap_end")))


def daily_open_rentals_by_store(t: Tables, start: str = CALENDAR_START,
                                end: str = CALENDAR_END) -> DataFrame:
    """Copies out at the end of each day, per store, for days in [start, end].

    A rental is open at the end of day D when it started before the next
    midnight and was not returned before it.  Each rental becomes two
    events (+1 on its first open day, -1 the day after its last), events are
    summed per (store, day), and a running sum over each store's event days
    gives the open count, spread over the days up to the next event.  No
    row is multiplied by the days it stays out.
    """
    first_day, last_day = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    rentals = current_with_copy(t, "rental_date", "return_date")
    spans = rentals.select(
        "store_id",
        F.greatest(utc_day("rental_date"), first_day).alias("d0"),
        F.least(F.coalesce(F.date_sub(utc_day("return_date"), 1), last_day), last_day)
        .alias("d1"),
    ).where(F.col("d0") <= F.col("d1"))
    events = (spans.select("store_id", F.col("d0").alias("day"), F.lit(1).alias("delta"))
              .unionByName(spans.select("store_id", F.date_add("d1", 1).alias("day"),
                                        F.lit(-1).alias("delta")))
              .groupBy("store_id", "day").agg(F.sum("delta").alias("delta")))
    per_store = Window.partitionBy("store_id").orderBy("day")
    levels = events.select(
        "store_id", "day",
        F.sum("delta").over(per_store.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("open_rentals"),
        F.lead("day").over(per_store).alias("next_day"))
    days = levels.where(F.col("open_rentals") > 0).select(
        "store_id", "open_rentals",
        F.explode(F.sequence("day", F.date_sub(F.coalesce("next_day", F.date_add(last_day, 1)), 1)))
        .alias("day"))
    return (days.where(F.col("day") <= last_day)
            .select("store_id", "day", F.col("open_rentals").cast("bigint")))


def _with_due(t: Tables, *cols: str) -> DataFrame:
    rentals = current_with_copy(t, "rental_date", "return_date", *cols)
    films = t.film.select("film_id", "rental_duration")
    return (rentals.join(films, "film_id")
            .withColumn("due_date", plus_days("rental_date", "rental_duration")))


def overdue_rentals(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Rentals kept past their film's allowed days, returned late or still out at ``as_of``."""
    cutoff = utc_timestamp(as_of)
    rentals = _with_due(t, "rental_id", "customer_id").where(F.col("rental_date") < cutoff)
    late = (F.col("return_date") > F.col("due_date")) | (
        F.col("return_date").isNull() & (cutoff > F.col("due_date")))
    return rentals.where(late).select(
        "rental_id", "customer_id", "film_id", "due_date", "return_date",
        days_between("due_date", F.coalesce(F.col("return_date"), cutoff)).alias("days_late"))


def late_returns_by_store_month(t: Tables) -> DataFrame:
    """Share of returned rentals that came back after their due date, per store and month."""
    returned = _with_due(t).where(F.col("return_date").isNotNull())
    return (returned.groupBy("store_id", month_string("rental_date").alias("rental_month"))
            .agg(F.count(F.lit(1)).alias("returned"),
                 F.count(F.when(F.col("return_date") > F.col("due_date"), 1)).alias("late"))
            .withColumn("late_share", F.col("late") / F.col("returned")))


def repeat_film_rentals(t: Tables) -> DataFrame:
    """Customers who rented the same film more than once (any store's copies)."""
    rentals = current_with_copy(t, "customer_id").where(F.col("customer_id").isNotNull())
    return (rentals.groupBy("customer_id", "film_id").agg(F.count(F.lit(1)).alias("rentals"))
            .where(F.col("rentals") >= 2))


def unpaid_rentals(t: Tables) -> DataFrame:
    """Current rentals whose rental_id no payment row carries."""
    return join_anti(current_rentals_of(t).select("rental_id", "customer_id", "rental_date"),
                     t.payment.select("rental_id"), "rental_id")


def _returned_seconds_per_category(t: Tables) -> DataFrame:
    """(category_id, secs, n): returned current rentals with existing copies,
    counted per category of the copy's film and rental length in seconds."""
    rentals = (current_with_copy(t, "rental_date", "return_date")
               .where(F.col("return_date").isNotNull())
               .select("film_id", elapsed_seconds("rental_date", "return_date").alias("secs"))
               .groupBy("film_id", "secs").agg(F.count(F.lit(1)).alias("n")))
    return (rentals.join(distinct_pairs(t.film_category, "film_id", "category_id"), "film_id")
            .select("category_id", "secs", "n"))


def rental_hours_histogram(t: Tables) -> DataFrame:
    """Returned rentals per category and whole days of length (rounded down)."""
    per = _returned_seconds_per_category(t)
    return (per.groupBy("category_id", F.floor(F.col("secs") / F.lit(86400)).alias("days"))
            .agg(F.sum("n").alias("rentals")))


def median_rental_hours_by_category(t: Tables) -> DataFrame:
    """Exact median length in hours of returned rentals, per category."""
    rentals = (current_with_copy(t, "rental_date", "return_date")
               .where(F.col("return_date").isNotNull())
               .select("film_id", elapsed_seconds("rental_date", "return_date").alias("secs"))
               .join(distinct_pairs(t.film_category, "film_id", "category_id"), "film_id"))
    medians = exact_median(rentals, "category_id", "secs")
    return medians.select("category_id", F.col("n").alias("rentals"),
                          (F.col("median") / F.lit(float(SECONDS_PER_HOUR))).alias("median_hours"))


def category_store_rental_matrix(t: Tables) -> DataFrame:
    """Current rentals per store and category of the copy's film."""
    per_film = (current_with_copy(t).groupBy("store_id", "film_id")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_film.join(distinct_pairs(t.film_category, "film_id", "category_id"), "film_id")
            .groupBy("store_id", "category_id").agg(F.sum("n").alias("rentals")))


def customer_favorite_category(t: Tables) -> DataFrame:
    """Per customer, the categories rented most often, ties kept."""
    per_film = (current_with_copy(t, "customer_id").where(F.col("customer_id").isNotNull())
                .groupBy("customer_id", "film_id").agg(F.count(F.lit(1)).alias("n")))
    counts = (per_film.join(distinct_pairs(t.film_category, "film_id", "category_id"), "film_id")
              .groupBy("customer_id", "category_id").agg(F.sum("n").alias("rentals")))
    return rank_per_group(counts, "customer_id", "rentals", 1, keep_rank=False)


def inventory_utilization_by_store(t: Tables, start: str = "2024-01-01 00:00:00",
                                   end: str = "2026-01-01 00:00:00") -> DataFrame:
    """Share of each store's copies rented at least once in [start, end)."""
    lo, hi = utc_timestamp(start), utc_timestamp(end)
    rented = (current_rentals_of(t)
              .where((F.col("rental_date") >= lo) & (F.col("rental_date") < hi))
              .select("inventory_id").distinct())
    copies = t.inventory.select("inventory_id", "store_id").join(
        rented.withColumn("_rented", F.lit(1)), "inventory_id", "left")
    return (copies.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.count("_rented").alias("rented_copies"))
            .withColumn("utilization", F.col("rented_copies") / F.col("copies")))


def lapsed_customers(t: Tables, as_of: str = AS_OF, gap_days: int = 90) -> DataFrame:
    """Active accounts whose latest rental before ``as_of`` is older than ``gap_days``, or absent."""
    cutoff = utc_timestamp(as_of)
    last = (current_rentals_of(t).where(F.col("rental_date") < cutoff)
            .groupBy("customer_id").agg(F.max("rental_date").alias("last_rental")))
    active = t.patron.where(F.col("activebool") == F.lit(True)).select("customer_id")
    joined = active.join(last, "customer_id", "left")
    threshold = plus_days(cutoff, -gap_days)
    return (joined.where(F.col("last_rental").isNull() | (F.col("last_rental") < threshold))
            .select("customer_id", "last_rental",
                    days_between("last_rental", cutoff).alias("days_since")))


def visits(rentals: DataFrame, gap_minutes: int = 30, known: DataFrame | None = None) -> DataFrame:
    """Group each customer's rentals into visits split by gaps over ``gap_minutes``.

    ``rentals`` holds current rentals (rental_id, customer_id, rental_date).
    A rental opens a new visit when it comes more than ``gap_minutes`` after
    the customer's previous rental.  Rows: customer_id, visit_start,
    visit_end, rentals.  ``known`` holds such rows of other rentals, which
    the visits are joined with.
    """
    rows = rentals.where(F.col("customer_id").isNotNull()).select(
        "customer_id", utc_day("rental_date").alias("_day"),
        F.col("rental_date").alias("visit_start"), F.col("rental_date").alias("visit_end"),
        F.lit(1).alias("rentals"))
    # Within each day first: a day of the walk-in account fits one task, and leaves at
    # most one visit per gap to be joined across days.
    by_day = _join_visits(rows, ["customer_id", "_day"], gap_minutes)
    parts = by_day.drop("_day")
    return _join_visits(parts if known is None else parts.unionByName(known), ["customer_id"], gap_minutes)


def _join_visits(parts: DataFrame, by: list[str], gap_minutes: int) -> DataFrame:
    """Join the parts of visits, equal in ``by``, that lie at most ``gap_minutes`` apart."""
    order = Window.partitionBy(*by).orderBy("visit_start", "visit_end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    last = F.unix_micros(F.max("visit_end").over(before))  # a part may lie within a longer one
    gap = F.unix_micros("visit_start") - last
    opens = F.when(last.isNull() | (gap > F.lit(gap_minutes * 60 * 1_000_000)), F.col("visit_start"))
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (parts.withColumn("_opens", opens)
            .withColumn("visit_start", F.max("_opens").over(upto))
            .groupBy(*by, "visit_start")
            .agg(F.max("visit_end").alias("visit_end"), F.sum("rentals").alias("rentals")))


def customer_visit_sessions(t: Tables) -> DataFrame:
    """Visits of each customer (batch form of the streaming query)."""
    return visits(current_rentals_of(t))


# SQL (DuckDB dialect) stating what each query returns, over the
# tables registered as views under their own names.
CUR = """cur AS (
  SELECT * FROM rental
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)"""
SECS = ("(CAST(floor(epoch(r.return_date)) AS BIGINT)"
        " - CAST(floor(epoch(r.rental_date)) AS BIGINT))")
FC = "(SELECT DISTINCT film_id, category_id FROM film_category)"
UTC_MONTH = "strftime(timezone('UTC', {}), '%Y-%m')"

RENTAL_ELAPSED_HOURS_SQL = f"""
WITH {CUR}
SELECT rental_id, {SECS} / 3600.0 AS elapsed_hours FROM cur r
"""

CUSTOMER_RETURNED_COUNTS_SQL = f"""
WITH {CUR}
SELECT customer_id, count(*) AS rentals, count(return_date) AS returned
FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

TOP_CUSTOMERS_BY_RENTALS_SQL = f"""
WITH {CUR}
SELECT customer_id, count(*) AS n FROM cur WHERE customer_id IS NOT NULL
GROUP BY customer_id ORDER BY n DESC, customer_id LIMIT 10
"""

CUSTOMER_RENTAL_GAPS_SQL = f"""
WITH {CUR}
SELECT rental_id, customer_id, rental_date,
       lag(rental_id) OVER w AS prev_rental_id,
       (epoch_us(rental_date) - epoch_us(lag(rental_date) OVER w)) / 3600000000.0 AS gap_hours
FROM cur WHERE customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY rental_date, rental_id)
"""

WEEKDAY_HOUR_RENTAL_HEATMAP_SQL = f"""
WITH {CUR},
cells AS (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour
          FROM range(1, 8) a(w), range(0, 24) b(h)),
c AS (SELECT CAST(isodow(timezone('UTC', rental_date)) AS INTEGER) AS weekday,
             CAST(hour(timezone('UTC', rental_date)) AS INTEGER) AS hour, count(*) AS n
      FROM cur GROUP BY ALL)
SELECT weekday, hour, coalesce(n, 0) AS rentals FROM cells LEFT JOIN c USING (weekday, hour)
"""

MONTHLY_RENTALS_BY_STORE_SQL = f"""
WITH {CUR}
SELECT i.store_id, {UTC_MONTH.format('r.rental_date')} AS rental_month, count(*) AS rentals,
       count(DISTINCT r.customer_id) AS customers, count(r.return_date) AS returned
FROM cur r JOIN inventory i USING (inventory_id)
GROUP BY ALL
"""

MONTHLY_RETENTION_COHORTS_SQL = f"""
WITH {CUR},
a AS (SELECT DISTINCT customer_id,
             year(timezone('UTC', rental_date)) * 12 + month(timezone('UTC', rental_date)) - 1 AS m
      FROM cur WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(m) AS c FROM a GROUP BY customer_id),
s AS (SELECT c, count(*) AS cohort_size FROM f GROUP BY c)
SELECT printf('%04d-%02d', c // 12, c % 12 + 1) AS cohort_month,
       CAST(m - c AS INTEGER) AS months_since, cohort_size, count(*) AS active
FROM a JOIN f USING (customer_id) JOIN s USING (c)
GROUP BY c, m - c, cohort_size
"""

DAILY_OPEN_RENTALS_BY_STORE_SQL = f"""
WITH {CUR},
days AS (SELECT CAST(d AS DATE) AS day
         FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
r AS (SELECT i.store_id, r.rental_date, r.return_date FROM cur r JOIN inventory i USING (inventory_id))
SELECT r.store_id, days.day, count(*) AS open_rentals
FROM days JOIN r
  ON r.rental_date < timezone('UTC', CAST(days.day + 1 AS TIMESTAMP))
 AND (r.return_date IS NULL OR r.return_date >= timezone('UTC', CAST(days.day + 1 AS TIMESTAMP)))
GROUP BY ALL
"""

OVERDUE_RENTALS_SQL = f"""
WITH {CUR},
x AS (SELECT r.rental_id, r.customer_id, i.film_id, r.return_date,
             r.rental_date + to_days(f.rental_duration) AS due_date
      FROM cur r JOIN inventory i USING (inventory_id) JOIN film f ON f.film_id = i.film_id
      WHERE r.rental_date < TIMESTAMPTZ '2026-01-01 00:00:00+00')
SELECT rental_id, customer_id, film_id, due_date, return_date,
       (epoch_us(coalesce(return_date, TIMESTAMPTZ '2026-01-01 00:00:00+00')) - epoch_us(due_date))
         / 86400000000.0 AS days_late
FROM x
WHERE return_date > due_date
   OR (return_date IS NULL AND TIMESTAMPTZ '2026-01-01 00:00:00+00' > due_date)
"""

LATE_RETURNS_BY_STORE_MONTH_SQL = f"""
WITH {CUR}
SELECT i.store_id, {UTC_MONTH.format('r.rental_date')} AS rental_month, count(*) AS returned,
       count(*) FILTER (WHERE r.return_date > r.rental_date + to_days(f.rental_duration)) AS late,
       (count(*) FILTER (WHERE r.return_date > r.rental_date + to_days(f.rental_duration)))
         / count(*) AS late_share
FROM cur r JOIN inventory i USING (inventory_id) JOIN film f ON f.film_id = i.film_id
WHERE r.return_date IS NOT NULL
GROUP BY ALL
"""

REPEAT_FILM_RENTALS_SQL = f"""
WITH {CUR}
SELECT r.customer_id, i.film_id, count(*) AS rentals
FROM cur r JOIN inventory i USING (inventory_id)
WHERE r.customer_id IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

UNPAID_RENTALS_SQL = f"""
WITH {CUR}
SELECT rental_id, customer_id, rental_date FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = c.rental_id)
"""

RENTAL_HOURS_HISTOGRAM_SQL = f"""
WITH {CUR}
SELECT fc.category_id, CAST(floor({SECS} / 86400.0) AS BIGINT) AS days, count(*) AS rentals
FROM cur r JOIN inventory i USING (inventory_id) JOIN {FC} fc ON fc.film_id = i.film_id
WHERE r.return_date IS NOT NULL
GROUP BY ALL
"""

MEDIAN_RENTAL_HOURS_BY_CATEGORY_SQL = f"""
WITH {CUR}
SELECT fc.category_id, count(*) AS rentals, median({SECS}) / 3600.0 AS median_hours
FROM cur r JOIN inventory i USING (inventory_id) JOIN {FC} fc ON fc.film_id = i.film_id
WHERE r.return_date IS NOT NULL
GROUP BY ALL
"""

CATEGORY_STORE_RENTAL_MATRIX_SQL = f"""
WITH {CUR}
SELECT i.store_id, fc.category_id, count(*) AS rentals
FROM cur r JOIN inventory i USING (inventory_id) JOIN {FC} fc ON fc.film_id = i.film_id
GROUP BY ALL
"""

CUSTOMER_FAVORITE_CATEGORY_SQL = f"""
WITH {CUR},
c AS (SELECT r.customer_id, fc.category_id, count(*) AS rentals
      FROM cur r JOIN inventory i USING (inventory_id) JOIN {FC} fc ON fc.film_id = i.film_id
      WHERE r.customer_id IS NOT NULL GROUP BY ALL)
SELECT customer_id, category_id, rentals FROM c
QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY rentals DESC) = 1
"""

INVENTORY_UTILIZATION_BY_STORE_SQL = f"""
WITH {CUR},
rented AS (SELECT DISTINCT inventory_id FROM cur
           WHERE rental_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
             AND rental_date < TIMESTAMPTZ '2026-01-01 00:00:00+00')
SELECT i.store_id, count(*) AS copies, count(rented.inventory_id) AS rented_copies,
       count(rented.inventory_id) / count(*) AS utilization
FROM inventory i LEFT JOIN rented USING (inventory_id)
GROUP BY i.store_id
"""

LAPSED_CUSTOMERS_SQL = f"""
WITH {CUR},
l AS (SELECT customer_id, max(rental_date) AS last_rental FROM cur
      WHERE rental_date < TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY customer_id)
SELECT p.customer_id, l.last_rental,
       (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(l.last_rental)) / 86400000000.0
         AS days_since
FROM patron p LEFT JOIN l USING (customer_id)
WHERE p.activebool
  AND (l.last_rental IS NULL
       OR l.last_rental < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY)
"""

CUSTOMER_VISIT_SESSIONS_SQL = f"""
WITH {CUR},
g AS (SELECT customer_id, rental_date,
             CASE WHEN lag(rental_date) OVER w IS NULL
                    OR epoch_us(rental_date) - epoch_us(lag(rental_date) OVER w) > 1800000000
                  THEN 1 ELSE 0 END AS new_visit
      FROM cur WHERE customer_id IS NOT NULL
      WINDOW w AS (PARTITION BY customer_id ORDER BY rental_date, rental_id)),
v AS (SELECT *, sum(new_visit) OVER (PARTITION BY customer_id ORDER BY rental_date
                                     ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT customer_id, min(rental_date) AS visit_start, max(rental_date) AS visit_end,
       count(*) AS rentals
FROM v GROUP BY customer_id, visit
"""

CUSTOMER_CHURN_BY_COHORT_MONTH_SQL = """
WITH cur AS (SELECT * FROM rental
             QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
m AS (SELECT customer_id, year(timezone('UTC', rental_date)) * 12
             + month(timezone('UTC', rental_date)) - 1 AS m FROM cur),
c AS (SELECT customer_id, min(m) AS cohort, max(m) AS last FROM m
      WHERE customer_id IS NOT NULL GROUP BY customer_id),
n AS (SELECT DISTINCT cohort, unnest(range((SELECT max(last) FROM c) - cohort + 1)) AS k FROM c)
SELECT format('{:04d}-{:02d}', n.cohort // 12, n.cohort % 12 + 1) AS cohort_month,
       CAST(k AS INT) AS months_since, count(*) AS cohort_size,
       count(CASE WHEN n.cohort + k <= last THEN 1 END) AS still_renting,
       count(CASE WHEN n.cohort + k <= last THEN 1 END) / count(*) AS share
FROM n JOIN c ON c.cohort = n.cohort GROUP BY n.cohort, k
"""

OVERLAPPING_COPY_RENTALS_SQL = """
WITH cur AS (SELECT * FROM rental
             QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
o AS (SELECT * FROM cur WHERE return_date IS NULL OR return_date > rental_date)
SELECT a.inventory_id, a.rental_id AS rental_a, b.rental_id AS rental_b,
       greatest(a.rental_date, b.rental_date) AS overlap_start,
       least(a.return_date, b.return_date) AS overlap_end
FROM o a JOIN o b ON a.inventory_id = b.inventory_id AND a.rental_id < b.rental_id
WHERE a.rental_date < coalesce(b.return_date, 'infinity') AND b.rental_date < coalesce(a.return_date, 'infinity')
"""
