"""Typing yellow text by name: null spellings, strict failures, lenient NULLs, wall-clock times."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from farebox.functions.casting import integer_value, type_yellow
from farebox.functions.nulls import normalize_nulls
from farebox.schemas import NULL_TOKENS, YELLOW_COLUMNS


def _line(spark, **values):
    row = {c: "" for c in YELLOW_COLUMNS}
    row.update(values)
    return spark.createDataFrame([tuple(row[c] for c in YELLOW_COLUMNS)], ", ".join(f"{c} string" for c in YELLOW_COLUMNS))


def test_every_null_spelling_becomes_null_exactly(spark):
    values = list(NULL_TOKENS) + [" NA", "Null", "x"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.v for r in normalize_nulls(df).collect()]
    assert got[: len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert got[len(NULL_TOKENS):] == [" NA", "Null", "x"]


def test_integer_codes_accept_whole_decimals(spark):
    df = type_yellow(_line(spark, VendorID="1.0", passenger_count="2", RatecodeID="N/A"))
    r = df.first()
    assert (r.VendorID, r.passenger_count, r.RatecodeID) == (1, 2, None)


@pytest.mark.parametrize("field,value", [("passenger_count", "1.5"), ("PULocationID", "1O2"),
                                         ("tpep_pickup_datetime", "2021-06-31 10:15:00"),
                                         ("fare_amount", "abc")])
def test_strict_typing_fails_on_untypeable_text(spark, field, value):
    with pytest.raises((PySparkException, CapturedException, Exception)):
        type_yellow(_line(spark, **{field: value})).collect()


def test_lenient_typing_reads_untypeable_text_as_null(spark):
    r = type_yellow(_line(spark, passenger_count="1.5", PULocationID="1O2",
                          tpep_pickup_datetime="2021-06-31 10:15:00"), strict=False).first()
    assert (r.passenger_count, r.PULocationID, r.tpep_pickup_datetime) == (None, None, None)


def test_times_are_wall_clock_whatever_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = type_yellow(_line(spark, tpep_pickup_datetime="2021-03-14 02:30:00")).first()
        assert r.tpep_pickup_datetime == dt.datetime(2021, 3, 14, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_columns_bind_by_name_not_position(spark):
    line = _line(spark, VendorID="2", trip_distance="3.5")
    reordered = line.select(*reversed(line.columns))
    extra = line.selectExpr("'tag' as extra_col", *line.columns)
    assert type_yellow(reordered).first().trip_distance == 3.5
    out = type_yellow(extra)
    assert out.columns[0] == "extra_col" and out.first().VendorID == 2


def test_quarantine_reports_the_first_bad_field_in_file_order(spark, tmp_path):
    from farebox.plans.feed_quality import bad_lines, split_typeable
    # Made-up lines of one file: clean, two bad fields, a bad time, NULL spellings only.
    rows = [
        dict(VendorID="1", passenger_count="1", PULocationID="5", tpep_pickup_datetime="2021-06-01 10:00:00"),
        dict(VendorID="2", passenger_count="1.5", PULocationID="1O2", tpep_pickup_datetime="2021-06-01 10:00:00"),
        dict(VendorID="2", passenger_count="2", PULocationID="7", tpep_pickup_datetime="2021-06-31 10:15:00"),
        dict(VendorID="N/A", passenger_count="NaN", PULocationID="", tpep_pickup_datetime="None"),
    ]
    full = [tuple(["yellow_tripdata_2021-06.csv.gz", i] + [r.get(c, "") for c in YELLOW_COLUMNS])
            for i, r in enumerate(rows)]
    schema = "source_file string, index bigint, " + ", ".join(f"{c} string" for c in YELLOW_COLUMNS)
    numbered = spark.createDataFrame(full, schema)
    bad = {r.line_index: (r.bad_column, r.bad_value) for r in bad_lines(numbered).collect()}
    assert bad == {1: ("passenger_count", "1.5"), 2: ("tpep_pickup_datetime", "2021-06-31 10:15:00")}
    good, quarantined = split_typeable(numbered)
    assert good.count() == 2 and quarantined.count() == 2
    assert {r.VendorID for r in good.collect()} == {1, None}


def test_strict_typing_stays_out_of_whole_stage_code(spark):
    """Typing all fields in one stage's code makes a method too long for Java to compile."""
    lines = spark.createDataFrame([["1"] * len(YELLOW_COLUMNS)], ", ".join(f"{c} string" for c in YELLOW_COLUMNS))
    plan = type_yellow(lines, strict=True)._jdf.queryExecution().executedPlan().toString()
    typing = [line for line in plan.splitlines() if "Project" in line and "RLIKE" in line]
    assert typing and not any("*(" in line for line in typing)


def test_strict_and_lenient_typing_read_the_same_numbers(spark):
    """Numbers that are told without the pattern are just those that match it."""
    texts = ["1", "-2.50", "+.5", "1.", "1e5", "1E-3", " 7 ", "\t8", "9\n", "inf", "-Infinity", "0x1p3", "0X1P3", "1d", "2F", "3D", "1e", ".", "-",
             "5\x01", "\x015", "1,5", "5%", "१", "1_0", "--1", "1 2"]
    for text in texts:
        lines = spark.createDataFrame([("1", text)], "VendorID string, fare_amount string")
        value = type_yellow(lines, strict=False).first().fare_amount
        if value is None:
            with pytest.raises(Exception, match="cannot type column fare_amount"):
                type_yellow(lines, strict=True).collect()
        else:
            assert type_yellow(lines, strict=True).first().fare_amount == value


def test_whole_numbers_keep_every_digit(spark):
    texts = ["9223372036854775807.0", "-9223372036854775808", "9223372036854775808", "007.", " +5.00 ", "1.0e1"]
    read = spark.createDataFrame([(t,) for t in texts], "t string").select(integer_value("t").alias("v")).collect()
    assert [r.v for r in read] == [9223372036854775807, -9223372036854775808, None, 7, 5, None]
