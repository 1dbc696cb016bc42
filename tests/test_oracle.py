"""Each report against SQL stating its result, run by DuckDB over the same tables."""

import pytest

from farebox.jobs import intake, unified_trips
from farebox.operators import graph, sketches
from farebox.plans import feed_drift, timelines
from farebox.plans import feed_quality as fq
from farebox.plans import green_questions as gq
from farebox.plans import green_reports as gr
from farebox.plans import primitives as pr
from farebox.plans import yellow_reports as yr
from tests.oracle import same_rows

CASES = [
    (gr.run_daily_zone_revenue, gr.DAILY_ZONE_REVENUE_SQL),
    (gr.run_borough_daily_revenue, gr.BOROUGH_DAILY_REVENUE_SQL),
    (gr.run_zone_pair_trip_counts, gr.ZONE_PAIR_TRIP_COUNTS_SQL),
    (gr.run_trip_duration_by_day, gr.TRIP_DURATION_BY_DAY_SQL),
    (gr.run_payment_type_tips, gr.PAYMENT_TYPE_TIPS_SQL),
    (gr.run_zone_daily_rank, gr.ZONE_DAILY_RANK_SQL),
    (gr.run_rolling_week_zone_trips, gr.ROLLING_WEEK_ZONE_TRIPS_SQL),
    (gr.run_fare_component_mismatch, gr.FARE_COMPONENT_MISMATCH_SQL),
    (gr.run_unknown_zone_trips, gr.UNKNOWN_ZONE_TRIPS_SQL),
    (gr.run_zone_trip_coverage, gr.ZONE_TRIP_COVERAGE_SQL),
    (gq.run_short_trip_count, gq.SHORT_TRIP_COUNT_SQL),
    (gq.run_longest_trip_per_day, gq.LONGEST_TRIP_PER_DAY_SQL),
    (yr.run_hourly_pickup_counts, yr.HOURLY_PICKUP_COUNTS_SQL),
    (yr.run_passenger_count_distribution, yr.PASSENGER_COUNT_DISTRIBUTION_SQL),
    (yr.run_monthly_trip_summary, yr.MONTHLY_TRIP_SUMMARY_SQL),
    (yr.run_congestion_surcharge_by_month, yr.CONGESTION_SURCHARGE_BY_MONTH_SQL),
    (yr.run_stray_pickup_rows, yr.STRAY_PICKUP_ROWS_SQL),
    (yr.run_vendor_monthly_share, yr.VENDOR_MONTHLY_SHARE_SQL),
    (yr.run_busiest_hour_per_zone, yr.BUSIEST_HOUR_PER_ZONE_SQL),
    (yr.run_airport_trip_summary, yr.AIRPORT_TRIP_SUMMARY_SQL),
    (yr.run_fleet_daily_comparison, yr.FLEET_DAILY_COMPARISON_SQL),
    (gr.run_zone_name_conflicts, gr.ZONE_NAME_CONFLICTS_SQL),
    (gr.run_parquet_scan, gr.PARQUET_SCAN_SQL),
    (fq.run_normalize_nulls, fq.NORMALIZE_NULLS_SQL),
    (fq.run_duplicate_trip_rows, fq.DUPLICATE_TRIP_ROWS_SQL),
    (gr.run_table_profile, gr.TABLE_PROFILE_SQL),
    (graph.run_zone_reachability, graph.ZONE_REACHABILITY_SQL),
    (sketches.run_approx_top_pickup_zones, sketches.APPROX_TOP_PICKUP_ZONES_SQL),
    (timelines.run_peak_trips_under_way, timelines.PEAK_TRIPS_UNDER_WAY_SQL),
    (timelines.run_next_pickup_after_dropoff, timelines.NEXT_PICKUP_AFTER_DROPOFF_SQL),
    (feed_drift.run_monthly_value_drift, feed_drift.MONTHLY_VALUE_DRIFT_SQL),
    (unified_trips.run_unified_trip_table, unified_trips.UNIFIED_TRIPS_SQL),
    (timelines.run_cabs_needed_at_midnight, timelines.CABS_NEEDED_AT_MIDNIGHT_SQL),
    (timelines.run_shareable_trips, timelines.SHAREABLE_TRIPS_SQL),
    (fq.run_pickup_month_restatements, fq.PICKUP_MONTH_RESTATEMENTS_SQL),
    (intake.run_monthly_feed_intake, intake.MONTHLY_FEED_INTAKE_SQL),
]


@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, data_dir, scale, runner, sql):
    folder = f"{data_dir}/{scale}"
    same_rows(runner(spark, folder), folder, sql)


PRIMITIVE_CASES = [
    (pr.run_filter_equals, pr.FILTER_EQUALS_SQL),
    (pr.run_filter_threshold, pr.FILTER_THRESHOLD_SQL),
    (pr.run_filter_time_range, pr.FILTER_TIME_RANGE_SQL),
    (pr.run_filter_on_date, pr.FILTER_ON_DATE_SQL),
    (pr.run_filter_date_range, pr.FILTER_DATE_RANGE_SQL),
    (pr.run_filter_conjunction, pr.FILTER_CONJUNCTION_SQL),
    (pr.run_date_literal_compare, pr.DATE_LITERAL_COMPARE_SQL),
    (pr.run_count_rows, pr.COUNT_ROWS_SQL),
    (pr.run_min_max, pr.MIN_MAX_SQL),
    (pr.run_average, pr.AVERAGE_SQL),
    (pr.run_group_max, pr.GROUP_MAX_SQL),
    (pr.run_group_count, pr.GROUP_COUNT_SQL),
    (pr.run_project_alias, pr.PROJECT_ALIAS_SQL),
    (pr.run_timestamp_to_date, pr.TIMESTAMP_TO_DATE_SQL),
    (pr.run_table_scan, pr.TABLE_SCAN_SQL),
    (pr.run_join_lookup, pr.JOIN_LOOKUP_SQL),
    (pr.run_join_two_roles, pr.JOIN_TWO_ROLES_SQL),
    (pr.run_filter_dimension, pr.FILTER_DIMENSION_SQL),
    (pr.run_group_sum, pr.GROUP_SUM_SQL),
    (fq.run_cast_columns, fq.CAST_COLUMNS_SQL),
    (fq.run_parse_timestamps, fq.PARSE_TIMESTAMPS_SQL),
]


@pytest.mark.parametrize("runner,sql", PRIMITIVE_CASES, ids=[c[0].__name__ for c in PRIMITIVE_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_primitives_match_sql_statement(spark, data_dir, scale, runner, sql):
    folder = f"{data_dir}/{scale}"
    same_rows(runner(spark, folder), folder, sql)
