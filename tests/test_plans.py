"""Plan checks: pruned scans, pushed filters, partial aggregation, no Python in the hot path."""

import pytest

from farebox.plans import green_questions as gq
from farebox.plans import green_reports as gr
from farebox.plans import yellow_reports as yr

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("runner", [
    gr.run_daily_zone_revenue, gr.run_borough_daily_revenue, gr.run_zone_pair_trip_counts,
    gr.run_trip_duration_by_day, gr.run_payment_type_tips, gr.run_zone_daily_rank,
    gr.run_rolling_week_zone_trips, gr.run_fare_component_mismatch, gr.run_unknown_zone_trips,
    gr.run_zone_trip_coverage, gr.run_table_profile, yr.run_top_routes, yr.run_hourly_pickup_counts,
    yr.run_airport_trip_summary, yr.run_stray_pickup_rows, yr.run_monthly_trip_summary,
    yr.run_vendor_monthly_share, yr.run_busiest_hour_per_zone, yr.run_fleet_daily_comparison,
    gq.run_short_trip_count, gq.run_top_pickup_zones, gq.run_top_tip_dropoff_zones,
], ids=lambda f: f.__name__)
def test_reports_stay_in_the_jvm(spark, sf, runner):
    plan = _plan(runner(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES)


def test_yellow_report_reads_only_needed_columns(spark, sf):
    plan = _plan(yr.run_top_routes(spark, sf))
    assert "ReadSchema: struct<PULocationID:string,DOLocationID:string>" in plan


def test_day_filter_reaches_the_scan(spark, sf):
    plan = _plan(gq.run_top_pickup_zones(spark, sf))
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), GreaterThanOrEqual(lpep_pickup_datetime" in plan


def test_reports_aggregate_before_the_shuffle(spark, sf):
    df = yr.run_monthly_trip_summary(spark, sf)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in text or "partial_count" in text


def _scanned_rows(df) -> list[int]:
    df.collect()
    found = []

    def walk(node):
        if "Scan" in node.nodeName() and node.metrics().contains("numOutputRows"):
            found.append(node.metrics().apply("numOutputRows").value())
        children = node.children().iterator()
        while children.hasNext():
            walk(children.next())

    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    walk(plan)
    return found


def test_one_day_lookup_skips_other_days(spark, tmp_path):
    from farebox.jobs import loads
    from farebox.plans.loaded_checks import trips_on_date
    from tests.test_loads import write_month
    landing = tmp_path / "landing"
    landing.mkdir()
    write_month(str(landing), "2021-01", 20000)
    location = str(tmp_path / "acc")
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    previous = hadoop.get("parquet.block.size")
    hadoop.setInt("parquet.block.size", 16384)
    try:
        loads.load_into_months(spark, str(landing), 2021, 1, location)
    finally:
        if previous is None:
            hadoop.unset("parquet.block.size")
        else:
            hadoop.set("parquet.block.size", previous)
    table = loads.read_accumulated(spark, location, with_pickup_date=True)
    day = trips_on_date(table, "2021-01-05")
    assert "pickup_date" not in day.columns
    expected = loads.read_accumulated(spark, location).where("to_date(tpep_pickup_datetime) = date'2021-01-05'")
    assert day.count() == expected.count() > 0
    assert sum(_scanned_rows(day)) < 20000 / 4


def test_monthly_load_plan_has_no_python(spark, tmp_path):
    from farebox.jobs import loads
    from tests.test_loads import write_month
    landing = tmp_path / "landing"
    landing.mkdir()
    write_month(str(landing), "2021-01", 300)
    plan = _plan(loads.read_month(spark, str(landing), 2021, 1))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "raise_error" in plan
