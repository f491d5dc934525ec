"""Batch queries over the raw feeds stored under one root folder.

Each function takes ``(spark, root)``, reads the feeds it needs from
``root`` (``<root>/<feed>.parquet``, all columns text), cleans them and
returns the lazy result. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentflow.operators import (
    analytics, approx, cleaning, graph, headers, history, intervals, joins, metrics, publish, quality,
)
from rentflow.plans import archive, jobs, quarantine
from rentflow.session import run_folder
from rentflow.sources import sinks
from rentflow.sources.feeds import POSITION, FeedSource


def raw(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return FeedSource(root).read(spark, feed)


def clean(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return cleaning.CLEANERS[feed](raw(spark, root, feed))


def _rentals(spark, root):
    return clean(spark, root, "rental_transactions")


def clean_rentals(spark: SparkSession, root: str) -> DataFrame:
    return _rentals(spark, root)


def clean_users(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root, "users")


def clean_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root, "vehicles")


def clean_locations(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root, "locations")


def rental_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Dropped rentals, read from the table written beside the clean one."""
    return quarantine.clean_with_rejects(spark, FeedSource(root), "rental_transactions", run_folder(spark, "cleaned-rentals"))


def dimension_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Dropped users, vehicles and locations, read from the tables written beside the clean ones."""
    output = run_folder(spark, "cleaned-dimensions")
    return cleaning.rejected_records({feed: quarantine.clean_with_rejects(spark, FeedSource(root), feed, output)
                                      for feed in ("users", "vehicles", "locations")})


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_metrics(_rentals(spark, root))


def overall_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.overall_metrics(_rentals(spark, root))


def location_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.location_metrics(_rentals(spark, root), clean_locations(spark, root))


def vehicle_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.vehicle_metrics(_rentals(spark, root), clean_vehicles(spark, root))


def user_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.user_metrics(_rentals(spark, root), clean_users(spark, root))


def rentals_with_pickup_location(spark: SparkSession, root: str) -> DataFrame:
    return joins.with_pickup_location(_rentals(spark, root), clean_locations(spark, root))


def rentals_with_vehicle(spark: SparkSession, root: str) -> DataFrame:
    return joins.with_vehicle(_rentals(spark, root), clean_vehicles(spark, root))


def rentals_with_user(spark: SparkSession, root: str) -> DataFrame:
    return joins.with_user(_rentals(spark, root), clean_users(spark, root))


# --- data quality --------------------------------------------------------------

def _raw_feeds(spark, root):
    return {f: raw(spark, root, f) for f in ("users", "vehicles", "locations", "rental_transactions")}


def cleaning_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.cleaning_counts(_raw_feeds(spark, root))


def profile_raw_feeds(spark: SparkSession, root: str) -> DataFrame:
    return quality.profile_feeds(_raw_feeds(spark, root))


def distinct_clean_rentals(spark: SparkSession, root: str) -> DataFrame:
    return quality.distinct_clean_rentals(_rentals(spark, root))


def conflicting_rental_versions(spark: SparkSession, root: str) -> DataFrame:
    return quality.conflicting_rental_versions(_rentals(spark, root))


def duplicate_keys_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys_report(_raw_feeds(spark, root))


def orphan_rentals(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_rentals(_rentals(spark, root), clean_users(spark, root),
                                  clean_vehicles(spark, root), clean_locations(spark, root))


def kpi_revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.kpi_revenue_reconciliation(_rentals(spark, root), clean_users(spark, root),
                                              clean_vehicles(spark, root), clean_locations(spark, root))


def vehicles_without_rentals(spark: SparkSession, root: str) -> DataFrame:
    return quality.vehicles_without_rentals(clean_vehicles(spark, root), _rentals(spark, root))


def users_without_rentals(spark: SparkSession, root: str) -> DataFrame:
    return quality.users_without_rentals(clean_users(spark, root), _rentals(spark, root))


def inactive_vehicle_rentals(spark: SparkSession, root: str) -> DataFrame:
    return quality.inactive_vehicle_rentals(_rentals(spark, root), clean_vehicles(spark, root))


# --- analytics -------------------------------------------------------------------

def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_revenue(_rentals(spark, root))


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_active_users(_rentals(spark, root))


def revenue_rollup_state_city(spark: SparkSession, root: str) -> DataFrame:
    return analytics.revenue_rollup_state_city(_rentals(spark, root), clean_locations(spark, root))


def rolling_7day_revenue(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rolling_7day_revenue(_rentals(spark, root))


def top_users_by_spending(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_users_by_spending(_rentals(spark, root))


def top_locations_per_state(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_locations_per_state(_rentals(spark, root), clean_locations(spark, root))


def daily_top_locations(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_top_locations(_rentals(spark, root), clean_locations(spark, root))


def vehicle_revenue_rank_in_type(spark: SparkSession, root: str) -> DataFrame:
    return analytics.vehicle_revenue_rank_in_type(_rentals(spark, root), clean_vehicles(spark, root))


def hourly_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hourly_demand_profile(_rentals(spark, root))


def one_way_flows(spark: SparkSession, root: str) -> DataFrame:
    return analytics.one_way_flows(_rentals(spark, root))


def duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    return analytics.duration_histogram(_rentals(spark, root))


def expired_license_rentals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.expired_license_rentals(_rentals(spark, root), clean_users(spark, root))


def vehicle_type_mix_by_state(spark: SparkSession, root: str) -> DataFrame:
    return analytics.vehicle_type_mix_by_state(
        _rentals(spark, root), clean_vehicles(spark, root), clean_locations(spark, root))


def monthly_brand_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_brand_revenue_share(_rentals(spark, root), clean_vehicles(spark, root))


def repeat_customers_by_location(spark: SparkSession, root: str) -> DataFrame:
    return analytics.repeat_customers_by_location(_rentals(spark, root))


def customer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_retention_cohorts(_rentals(spark, root))


def new_vs_returning_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.new_vs_returning_daily(_rentals(spark, root))


def location_daily_net_flow(spark: SparkSession, root: str) -> DataFrame:
    return analytics.location_daily_net_flow(_rentals(spark, root))


def duration_price_model(spark: SparkSession, root: str) -> DataFrame:
    return analytics.duration_price_model(_rentals(spark, root), clean_vehicles(spark, root))


# --- interval sweeps ---------------------------------------------------------------

def vehicle_idle_gaps(spark: SparkSession, root: str) -> DataFrame:
    return intervals.vehicle_idle_gaps(_rentals(spark, root))


def vehicle_utilization(spark: SparkSession, root: str) -> DataFrame:
    return intervals.vehicle_utilization(_rentals(spark, root))


def double_booked_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return intervals.double_booked_vehicles(_rentals(spark, root))


def overlapping_user_rentals(spark: SparkSession, root: str) -> DataFrame:
    return intervals.overlapping_user_rentals(_rentals(spark, root))


def peak_concurrent_rentals(spark: SparkSession, root: str) -> DataFrame:
    return intervals.peak_concurrent_rentals(_rentals(spark, root))


def user_rental_sessions(spark: SparkSession, root: str) -> DataFrame:
    return intervals.user_rental_sessions(_rentals(spark, root))


def accrued_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return intervals.accrued_daily_revenue(_rentals(spark, root))


def user_spending_deciles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.user_spending_deciles(_rentals(spark, root))


# --- approximate, sampled, graph and history views -----------------------------------

def approx_daily_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_distinct_users(_rentals(spark, root))


def approx_unique_vehicles_by_location(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_unique_vehicles_by_location(_rentals(spark, root), clean_locations(spark, root))


def approx_amount_quantiles_by_location(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_amount_quantiles_by_location(_rentals(spark, root))


def approx_heavy_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_heavy_vehicles(_rentals(spark, root))


def sampled_rentals(spark: SparkSession, root: str) -> DataFrame:
    positioned = FeedSource(root).read(spark, "rental_transactions", positioned=True)
    return approx.sampled_rentals(cleaning.clean_rentals(positioned, keep=(POSITION,)), POSITION)


def shared_contact_user_groups(spark: SparkSession, root: str) -> DataFrame:
    return graph.shared_contact_user_groups(clean_users(spark, root))


def location_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    return graph.location_flow_rank(_rentals(spark, root))


def vehicle_version_history(spark: SparkSession, root: str) -> DataFrame:
    positioned = FeedSource(root).read(spark, "vehicles", positioned=True)
    return history.vehicle_version_history(cleaning.clean_vehicles(positioned, keep=(POSITION,)))


# --- landed files, jobs, publishing and archiving -------------------------------------

def audit_landed_headers(spark: SparkSession, root: str) -> DataFrame:
    return headers.audit_headers(spark.read.parquet(f"{root.rstrip('/')}/landed_files.parquet"))


def archive_outputs(spark: SparkSession, root: str) -> DataFrame:
    return publish.archive_decisions(spark.read.parquet(f"{root.rstrip('/')}/archive_requests.parquet"))


def archive_outputs_copy(spark: SparkSession, root: str) -> DataFrame:
    return archive.publish_and_archive(spark, FeedSource(root), spark.read.parquet(f"{root.rstrip('/')}/archive_requests.parquet"))


def refresh_fleet(spark: SparkSession, root: str) -> DataFrame:
    return jobs.refresh_fleet(spark, FeedSource(root), run_folder(spark, "fleet"))


def refresh_customers(spark: SparkSession, root: str) -> DataFrame:
    return jobs.refresh_customers(spark, FeedSource(root), run_folder(spark, "customers"))


def nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "nightly")
    return jobs.nightly_refresh(spark, FeedSource(root), f"{run}/output", f"{run}/archive", "nightly")


def query_published_daily(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "published")
    jobs.refresh_fleet(spark, FeedSource(root), run).collect()
    jobs.refresh_customers(spark, FeedSource(root), run).collect()
    return publish.query_published(spark, run, jobs.NIGHTLY_SQL, save_to=f"{run}/queries/daily_metrics")


# An example of a caller's own query over the published tables: revenue and
# rentals per pickup state from the location KPI table.
STATE_REVENUE_SQL = """
SELECT state, SUM(total_revenue) AS total_revenue, SUM(total_transactions) AS total_transactions,
       COUNT(*) AS locations
FROM location_metrics
GROUP BY state
"""


def query_published_sql(spark: SparkSession, root: str, sql: str = STATE_REVENUE_SQL) -> DataFrame:
    run = run_folder(spark, "published")
    jobs.refresh_fleet(spark, FeedSource(root), run).collect()
    jobs.refresh_customers(spark, FeedSource(root), run).collect()
    return publish.query_published(spark, run, sql)


# Revenue by pickup state, to the cent, as a report outside this library would ask for it.
PICKUP_STATES_SQL = """
SELECT state, COUNT(DISTINCT location_id) AS locations, SUM(total_transactions) AS rentals,
       CAST(SUM(CAST(total_revenue AS DECIMAL(38, 2))) AS DOUBLE) AS revenue
FROM location_metrics
GROUP BY state
"""


def published_sql_by_state(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "published")
    jobs.refresh_fleet(spark, FeedSource(root), run).collect()
    jobs.refresh_customers(spark, FeedSource(root), run).collect()
    return publish.query_apart(spark, run, PICKUP_STATES_SQL)


def published_consistency(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "consistency")
    jobs.refresh_customers(spark, FeedSource(root), run).collect()
    return jobs.published_consistency(spark, run, _rentals(spark, root))


def partitioned_clean_rentals(spark: SparkSession, root: str) -> DataFrame:
    path = f"{run_folder(spark, 'partitioned')}/rentals"
    sinks.write_partitioned_by_date(_rentals(spark, root), path, whole=True)
    return sinks.rows_per_date(spark, path)
