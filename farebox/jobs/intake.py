"""Take in monthly trip files in turn: bad lines set aside, each trip stored once, every line accounted for.

A feed has three tables that start with its name:

* ``_trips``: every trip once, typed, with a key over its values and the intake that brought it;
* ``_quarantine``: lines with a value that cannot be typed, as text, with that column and value;
* ``_files``: one row for each file taken in, with the counts of its lines.

The row in ``_files`` is written last and makes an intake count. Rows of an intake that was
stopped before stay without effect, since readers only take those of finished intakes; the
file is simply taken in again. A file that is already in ``_files`` changes nothing. Intakes
of one feed must not run at the same time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.relational import dealt
from farebox.plans import tables
from farebox.plans.feed_quality import store_checked
from farebox.plans.yellow_reports import NULL_SPELLINGS_SQL, typed_sql
from farebox.schemas import YELLOW_COLUMNS, YELLOW_TYPES
from farebox.session import materialize, work_folder
from farebox.sinks.tables import append_table

COUNTS = ("lines_read", "bad_lines", "known_lines", "added_trips", "repeated_lines", "trips_stored")
_LAYOUT = {
    "trips": {"intake": "string", "key_1": "bigint", "key_2": "bigint"} | YELLOW_TYPES,
    "quarantine": {"intake": "string", "source_file": "string", "bad_column": "string", "bad_value": "string"} | dict.fromkeys(YELLOW_COLUMNS, "string"),
    "files": {"intake": "string", "source_file": "string"} | dict.fromkeys(COUNTS, "bigint"),
}


def create_feed(spark: SparkSession, feed: str) -> None:
    """Create the feed's empty tables unless they exist."""
    for table, columns in _LAYOUT.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {feed}_{table} ({', '.join(f'{c} {kind}' for c, kind in columns.items())}) USING parquet")


def finished_rows(spark: SparkSession, feed: str, table: str) -> DataFrame:
    """Rows of ``trips`` or ``quarantine`` that finished intakes brought."""
    return spark.table(f"{feed}_{table}").join(spark.table(f"{feed}_files").select("intake"), "intake", "left_semi")


def _trip_key(seed: int) -> Column:
    """Half of a 128-bit key over the typed values of a trip; a NULL only equals a NULL."""
    return F.xxhash64(F.lit(seed), *[part for c in YELLOW_COLUMNS for part in (F.col(c).isNull(), F.col(c))])


def take_in(lines: DataFrame, feed: str, file: str) -> None:
    """Take in the text ``lines`` of one monthly ``file``, unless the feed already holds that file.

    Each line is read and typed once. Equal trips of the file are counted together before they
    meet the stored ones, of which only the keys are read.
    """
    spark = lines.sparkSession
    files = spark.table(f"{feed}_files")
    if files.where(F.col("source_file") == file).limit(1).count():
        return
    intake = uuid.uuid4().hex
    checked = store_checked(lines.select(*YELLOW_COLUMNS))
    bad = checked.where("bad_column is not null")
    append_table(bad.select(F.lit(intake).alias("intake"), F.lit(file).alias("source_file"), "bad_column", "bad_value", "line.*"), f"{feed}_quarantine")

    keys = ["key_1", "key_2"]
    good = checked.where("bad_column is null").select(*YELLOW_COLUMNS, _trip_key(1).alias("key_1"), _trip_key(2).alias("key_2"))
    trips = dealt(good, *keys).groupBy(*keys, *YELLOW_COLUMNS).agg(F.count("*").alias("lines"))
    stored = finished_rows(spark, feed, "trips").select("key_1", "key_2", F.lit(True).alias("known"))
    found = materialize(trips.join(stored, keys, "left"), "intake")
    append_table(found.where("known is null").withColumn("intake", F.lit(intake)), f"{feed}_trips")

    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    known, new = F.col("known").isNotNull(), F.col("known").isNull()
    n = found.agg(total(F.when(known, F.col("lines"))).alias("known_lines"), F.count_if(new).alias("added_trips"),
                  total(F.when(new, F.col("lines") - 1)).alias("repeated_lines")).first().asDict()
    n["bad_lines"] = spark.table(f"{feed}_quarantine").where(F.col("intake") == intake).count()
    n["lines_read"] = lines.count()
    if n["lines_read"] != n["bad_lines"] + n["known_lines"] + n["added_trips"] + n["repeated_lines"]:
        raise RuntimeError(f"the lines of {file} do not add up: {n}")
    n["trips_stored"] = files.agg(total("added_trips")).first()[0] + n["added_trips"]
    row = spark.range(1).select(F.lit(intake).alias("intake"), F.lit(file).alias("source_file"), *[F.lit(n[c]).cast("bigint").alias(c) for c in COUNTS])
    append_table(row, f"{feed}_files")


def take_in_months(lines: DataFrame, feed: str) -> DataFrame:
    """Take in all files of ``lines`` by the month in their names; return the counts of every file of the feed.

    The lines are first stored file by file, so that no intake reads those of other files.
    """
    spark = lines.sparkSession
    create_feed(spark, feed)
    landing = work_folder(spark, "landing")
    lines.write.partitionBy("source_file").parquet(landing)
    lines = spark.read.schema(lines.schema).parquet(landing)
    month = F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)
    for row in lines.select(month.alias("month"), "source_file").distinct().orderBy("month", "source_file").collect():  # one row a file
        take_in(lines.where(F.col("source_file") == row.source_file), feed, row.source_file)
    return spark.table(f"{feed}_files").select("source_file", *COUNTS)


def run_monthly_feed_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Take in the whole yellow feed, late files included, into a new feed."""
    return take_in_months(tables.all_yellow_lines(spark, folder), f"yellow_feed_{uuid.uuid4().hex[:12]}")


def _bad_sql(column: str) -> str:
    value = typed_sql(column).rsplit(" AS ", 1)[0]
    return f"({column} NOT IN ({NULL_SPELLINGS_SQL}) AND {value} IS NULL)"


MONTHLY_FEED_INTAKE_SQL = f"""
WITH l AS (SELECT * FROM yellow_trips_raw UNION ALL BY NAME SELECT * FROM yellow_late_files_raw),
c AS (SELECT *, {' OR '.join(_bad_sql(c) for c in YELLOW_COLUMNS if YELLOW_TYPES[c] != 'string')} AS bad FROM l),
f AS (SELECT source_file, COUNT(*) AS lines_read, COUNT(*) FILTER (bad) AS bad_lines FROM c GROUP BY 1),
y AS (SELECT source_file, {', '.join(typed_sql(c) for c in YELLOW_COLUMNS)} FROM c WHERE bad IS NOT TRUE),
g AS (SELECT *, COUNT(*) AS n FROM y GROUP BY ALL),
t AS (SELECT source_file, n, source_file = MIN(source_file) OVER (PARTITION BY {', '.join(YELLOW_COLUMNS)}) AS new FROM g),
s AS (SELECT source_file, COALESCE(SUM(n) FILTER (NOT new), 0) AS known_lines, COUNT(*) FILTER (new) AS added_trips, COALESCE(SUM(n - 1) FILTER (new), 0) AS repeated_lines FROM t GROUP BY 1)
SELECT source_file, lines_read, bad_lines, COALESCE(known_lines, 0)::BIGINT AS known_lines, COALESCE(added_trips, 0) AS added_trips,
    COALESCE(repeated_lines, 0)::BIGINT AS repeated_lines, (SUM(COALESCE(added_trips, 0)) OVER (ORDER BY source_file))::BIGINT AS trips_stored
FROM f LEFT JOIN s USING (source_file)"""
