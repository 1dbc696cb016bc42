"""Properties: typing rules against a plain-Python statement of them, exact money sums,
and results that do not depend on the session time zone or the shuffle partition count."""

from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.functions.casting import integer_value
from farebox.operators.relational import money_sum
from farebox.plans import green_reports, yellow_reports

texts = st.one_of(
    st.integers(-10**6, 10**6).map(str),
    st.integers(-10**6, 10**6).map(lambda i: f"{i}.0"),
    st.decimals(-1000, 1000, places=2, allow_nan=False, allow_infinity=False).map(str),
    st.text(alphabet="0123456789.-+eEaO ", min_size=0, max_size=6),
)


def python_integer(text):
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    if "e" in text.lower() or text.strip() in ("", "+", "-"):
        return None
    return int(d)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_integer_codes_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.n for r in df.select(integer_value(F.col("v")).alias("n")).collect()]
    for v, g in zip(values, got):
        want = python_integer(v)
        if want is not None and "e" not in v.lower():
            assert g == want, v
        elif g is not None:
            assert Decimal(v.strip()) == g, v


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-10**8, 10**8), min_size=1, max_size=200), st.integers(1, 8))
def test_money_sums_hold_whatever_the_partitioning(spark, cents, parts):
    df = spark.createDataFrame([(c / 100,) for c in cents], "amount double").repartition(parts)
    assert abs(df.agg(money_sum("amount").alias("s")).first().s - sum(cents) / 100) < 1e-5


def _rows(df):
    # Means are plain floating-point averages, so compare them to 9 places.
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_reports_ignore_the_session_time_zone(spark, sf):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = _rows(green_reports.run_trip_duration_by_day(spark, sf))
        b = _rows(yellow_reports.run_hourly_pickup_counts(spark, sf))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert _rows(green_reports.run_trip_duration_by_day(spark, sf)) == a
        assert _rows(yellow_reports.run_hourly_pickup_counts(spark, sf)) == b
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_reports_ignore_the_shuffle_partition_count(spark, sf):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        a = _rows(yellow_reports.run_monthly_trip_summary(spark, sf))
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        assert _rows(yellow_reports.run_monthly_trip_summary(spark, sf)) == a
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_dealt_rows_go_to_more_tasks_the_more_are_read(spark):
    from farebox.operators.relational import SHARES, dealt
    few, many = (dealt(spark.range(0, 1000, 1, n), "id") for n in (1, 20))
    assert many.rdd.getNumPartitions() == 20 * SHARES > few.rdd.getNumPartitions() and many.distinct().count() == 1000
