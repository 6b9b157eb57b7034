"""Each query run over the Parquet tables stored under one folder.

Every function here takes ``(spark, root)``, opens the rental tables under
``root`` (``<root>/<table>.parquet``), pins the session to UTC and returns
the query's DataFrame without running it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelcount.plans import (activity, blocks, catalog, documents, erasure, estimates, forecast,
                             history, households, intake, job, learning, network, nightly, profile,
                             reports, revenue, search, stock, warehouse)
from reelcount.schemas import TABLE_COLUMNS
from reelcount.session import checkpoint_dir, use_utc
from reelcount.sources.tables import Tables, open_tables


def _tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return open_tables(spark, root)


def _over(query: Callable[[Tables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The query as a function of a session and a folder of tables."""
    def run(spark: SparkSession, root: str) -> DataFrame:
        return query(_tables(spark, root))

    run.__doc__ = query.__doc__
    return run


def _new_folder(spark: SparkSession, name: str) -> str:
    """A folder that does not exist yet, in the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"


films_per_category = _over(reports.films_per_category)
top_actors_by_rental_hours = _over(reports.top_actors_by_rental_hours)
top_category_by_store_payments = _over(reports.top_category_by_store_payments)
films_not_in_inventory = _over(reports.films_not_in_inventory)
top_actors_in_category = _over(reports.top_actors_in_category)
customer_activity_by_city = _over(reports.customer_activity_by_city)
top_category_per_city = _over(reports.top_category_per_city)
rental_elapsed_hours = _over(activity.rental_elapsed_hours)
customer_returned_counts = _over(activity.customer_returned_counts)
top_customers_by_rentals = _over(activity.top_customers_by_rentals)
customer_rental_gaps = _over(activity.customer_rental_gaps)
weekday_hour_rental_heatmap = _over(activity.weekday_hour_rental_heatmap)
monthly_rentals_by_store = _over(activity.monthly_rentals_by_store)
monthly_retention_cohorts = _over(activity.monthly_retention_cohorts)
customer_churn_by_cohort_month = _over(activity.customer_churn_by_cohort_month)
overlapping_copy_rentals = _over(activity.overlapping_copy_rentals)
daily_open_rentals_by_store = _over(activity.daily_open_rentals_by_store)
overdue_rentals = _over(activity.overdue_rentals)
late_returns_by_store_month = _over(activity.late_returns_by_store_month)
repeat_film_rentals = _over(activity.repeat_film_rentals)
unpaid_rentals = _over(activity.unpaid_rentals)
rental_hours_histogram = _over(activity.rental_hours_histogram)
median_rental_hours_by_category = _over(activity.median_rental_hours_by_category)
category_store_rental_matrix = _over(activity.category_store_rental_matrix)
customer_favorite_category = _over(activity.customer_favorite_category)
inventory_utilization_by_store = _over(activity.inventory_utilization_by_store)
lapsed_customers = _over(activity.lapsed_customers)
customer_visit_sessions = _over(activity.customer_visit_sessions)
film_copy_counts = _over(catalog.film_copy_counts)
films_by_cast_size_rank = _over(catalog.films_by_cast_size_rank)
actor_filmography_counts = _over(catalog.actor_filmography_counts)
actor_top_category = _over(catalog.actor_top_category)
film_popularity_by_category = _over(catalog.film_popularity_by_category)
stocked_never_rented_films = _over(catalog.stocked_never_rented_films)
film_availability_by_store = _over(catalog.film_availability_by_store)
rating_mix_by_store = _over(catalog.rating_mix_by_store)
top_films_per_city = _over(catalog.top_films_per_city)
duplicate_titles_normalized = _over(catalog.duplicate_titles_normalized)
shared_email_customers = _over(catalog.shared_email_customers)
cities_without_addresses = _over(catalog.cities_without_addresses)
revenue_by_category = _over(revenue.revenue_by_category)
monthly_revenue_by_store = _over(revenue.monthly_revenue_by_store)
refunds_by_store_month = _over(revenue.refunds_by_store_month)
customer_lifetime_value = _over(revenue.customer_lifetime_value)
rental_payment_reconciliation = _over(revenue.rental_payment_reconciliation)
staff_activity_summary = _over(revenue.staff_activity_summary)
city_revenue_rollup = _over(revenue.city_revenue_rollup)
film_revenue_ranking = _over(revenue.film_revenue_ranking)
customer_rfm_scores = _over(revenue.customer_rfm_scores)
actor_costar_pairs = _over(network.actor_costar_pairs)
actor_costar_components = _over(network.actor_costar_components)
actor_costar_distance = _over(network.actor_costar_distance)
actor_costar_pagerank = _over(network.actor_costar_pagerank)
similar_films_by_renters = _over(network.similar_films_by_renters)
heavy_hitter_films = _over(estimates.heavy_hitter_films)
approx_distinct_customers_by_store_month = _over(estimates.approx_distinct_customers_by_store_month)
approx_rental_hours_quantiles = _over(estimates.approx_rental_hours_quantiles)
sampled_revenue_by_store = _over(estimates.sampled_revenue_by_store)


def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return intake.load_catalog(lambda name: spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"))


duplicate_rows_report = _over(intake.duplicate_rows_report)
referential_integrity_report = _over(intake.referential_integrity_report)
rental_intake_validation = _over(intake.rental_intake_validation)
payment_intake_dedup = _over(intake.payment_intake_dedup)
rental_current_merge = _over(intake.rental_current_merge)


def rental_month_partitioned_export(spark: SparkSession, root: str) -> DataFrame:
    """Export current rentals by month under the session's shared scratch folder
    and return the rows written per month, read back."""
    out = f"{checkpoint_dir(spark).rstrip('/')}/rental_month_export/{uuid.uuid4().hex}"
    return intake.export_rentals_by_month(_tables(spark, root), out)


def rental_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole report job into a fresh folder under the session's shared
    scratch folder and return the rows written per report."""
    out = f"{checkpoint_dir(spark).rstrip('/')}/rental_reports/{uuid.uuid4().hex}"
    return job.run_job(spark, _tables(spark, root), out)


film_recommendations = _over(learning.film_recommendations)
customer_segments = _over(learning.customer_segments)
overdue_return_classifier = _over(learning.overdue_return_classifier)
conform_schema = _over(blocks.conform_film_head)
project_columns = _over(blocks.project_columns)
derive_column = _over(blocks.derive_column)
drop_columns = _over(blocks.drop_columns)
alias_column = _over(blocks.alias_column)
alias_relation = _over(blocks.alias_relation)
filter_equals = _over(blocks.filter_equals)
filter_less_than = _over(blocks.filter_less_than)
filter_flag = _over(blocks.filter_flag)
filter_is_null = _over(blocks.filter_is_null)
filter_any = _over(blocks.filter_any)
fill_nulls = _over(blocks.fill_nulls)
join_inner = _over(blocks.inner_join)
join_chain = _over(blocks.chain_join)
join_left = _over(blocks.left_join)
join_anti = _over(blocks.anti_join)
join_fanout_sum = _over(blocks.fanout_sum)
join_lookup = _over(blocks.lookup_join)
agg_count = _over(blocks.count_per_key)
agg_sum = _over(blocks.sum_per_key)
agg_multi_key = _over(blocks.sum_per_keys)
agg_conditional_counts = _over(blocks.conditional_counts)
rank_global = _over(blocks.global_rank)
rank_per_group = _over(blocks.group_rank)
sort_single_key = _over(blocks.sorted_titles)
sort_multi_key = _over(blocks.sorted_pairs)
top_k = _over(blocks.top_renters)
fn_epoch_seconds = _over(blocks.epoch_of_rentals)
fn_elapsed_hours = _over(blocks.hours_of_rentals)
fn_lower = _over(blocks.lower_titles)
fn_starts_with = _over(blocks.cities_starting_with)
fn_contains = _over(blocks.cities_containing)


def sink_csv(spark: SparkSession, root: str) -> DataFrame:
    """Patrons written as headerless CSV under the session's shared scratch folder, read back."""
    out = f"{checkpoint_dir(spark).rstrip('/')}/csv/{uuid.uuid4().hex}"
    return blocks.patrons_csv(_tables(spark, root), out)


def sink_csv_sharded(spark: SparkSession, root: str) -> DataFrame:
    """Films written as three CSV files under the session's shared scratch folder, read back."""
    out = f"{checkpoint_dir(spark).rstrip('/')}/csv/{uuid.uuid4().hex}"
    return blocks.films_csv_sharded(_tables(spark, root), out)


store_category_revenue = _over(revenue.store_category_revenue)
actor_revenue = _over(revenue.actor_revenue)
late_fee_payments = _over(revenue.late_fee_payments)

payments_with_rental_version = _over(history.payments_with_rental_version)
film_stockout_hours_by_store = _over(stock.film_stockout_hours_by_store)
copy_payback_dates = _over(stock.copy_payback_dates)
daily_rental_forecast_by_store = _over(forecast.daily_rental_forecast_by_store)
expected_returns_by_store = _over(forecast.expected_returns_by_store)
monthly_rentals_as_reported = _over(history.monthly_rentals_as_reported)
customer_household_groups = _over(households.customer_household_groups)


def rental_history_intervals(spark: SparkSession, root: str) -> DataFrame:
    """The history of all rentals, written in two loads and read back."""
    return history.rental_history_table(spark, _tables(spark, root), _new_folder(spark, "history"))


def rental_warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """The star schema written to a new folder; returns its fact table."""
    return warehouse.build_warehouse(spark, _tables(spark, root), _new_folder(spark, "warehouse"))


def film_catalogue_documents(spark: SparkSession, root: str) -> DataFrame:
    """One nested document per film, written as JSON lines and read back."""
    return documents.published_film_documents(spark, _tables(spark, root),
                                              _new_folder(spark, "film-documents"))


def nightly_extract_load(spark: SparkSession, root: str) -> DataFrame:
    """All nights loaded into new analysts' tables, in three loads; returns what each day brought."""
    return nightly.nightly_extract_load(spark, _tables(spark, root), _new_folder(spark, "nightly"))


def customer_erasure_job(spark: SparkSession, root: str) -> DataFrame:
    """Closed accounts erased in a new copy of the account and address tables; returns the rows erased."""
    return erasure.erase_customers(spark, _tables(spark, root), _new_folder(spark, "erasure"))


def film_search_index(spark: SparkSession, root: str) -> DataFrame:
    """The word index of the catalogue, written to a new folder and read back."""
    return search.write_search_index(spark, _tables(spark, root), _new_folder(spark, "search"))


def column_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every column of the tables as they are stored."""
    use_utc(spark)
    return profile.column_profile({name: spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
                                   for name in TABLE_COLUMNS})
