"""Checks on the yellow feed as delivered: null spellings, typing, repeats, ordinals.

These jobs look at the text of each line before or while it is typed, so they
find what a load would reject or silently keep.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.casting import type_yellow, typed_value, untypeable
from farebox.functions.nulls import normalize_nulls, null_if_token
from farebox.operators.relational import dealt, money_sum
from farebox.plans import tables
from farebox.plans.yellow_reports import typed_sql
from farebox.schemas import NULL_TOKENS, YELLOW_COLUMNS, YELLOW_NON_TIME_COLUMNS, YELLOW_TIME_COLUMNS, YELLOW_TYPES
from farebox.session import materialize, sql_settings, work_folder
from farebox.sinks.tables import write_parquet
from farebox.sources.files import numbered_lines

#: How many numbers stand for the keys of lines in a first, rough comparison.
KEY_SLOTS = 1 << 22
LOADED_MONTH_FILES = tuple(f"yellow_tripdata_2021-{m:02d}.csv.gz" for m in range(1, 6))


def line_key(columns=YELLOW_COLUMNS) -> F.Column:
    """A 128-bit key identifying a line by its field texts.

    Two xxHash64 values with different seeds over every field's length and
    text (a NULL field hashes as length -1), so moved or missing fields change
    the key. Shuffles and state then carry 16 bytes per line instead of its
    text; an accidental collision among n lines has probability about n^2 / 2^129.
    """
    parts = []
    for c in columns:
        parts += [F.coalesce(F.length(c), F.lit(-1)), F.coalesce(F.col(c), F.lit(""))]
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("h1"), F.xxhash64(F.lit(2), *parts).alias("h2"))


def distinct_trips(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The named columns, typed leniently, of every trip once; lines with equal texts are one trip.

    Lines are dealt by their keys before they are compared, since nearly all differ.
    """
    texts = dealt(lines.select(line_key().alias("k"), *columns), "k").distinct()
    return type_yellow(texts.drop("k"), strict=False)


def normalized_lines(lines: DataFrame) -> DataFrame:
    """Null spellings as NULL in every field except ``source_file``."""
    return normalize_nulls(lines, [c for c in lines.columns if c != "source_file"])


def row_ordinal(lines: DataFrame) -> DataFrame:
    """Each line's 0-based position within its monthly file, text untouched."""
    return numbered_lines(lines, group="source_file", name="index")


def cast_columns(lines: DataFrame) -> DataFrame:
    """Strictly typed non-time columns; a value that does not fit fails the query."""
    typed = type_yellow(lines.select("source_file", *YELLOW_NON_TIME_COLUMNS), strict=True)
    return typed.select("source_file", *YELLOW_NON_TIME_COLUMNS)


def parse_timestamps(lines: DataFrame) -> DataFrame:
    """Pickup and drop-off text as zoneless timestamps; an impossible time fails the query."""
    typed = type_yellow(lines.select("source_file", *YELLOW_TIME_COLUMNS), strict=True)
    return typed.select("source_file", *YELLOW_TIME_COLUMNS)


def first_bad_value(lines: DataFrame) -> tuple[F.Column, F.Column]:
    """The first column of a line whose text cannot be typed, and that text; both NULL for a good line."""
    checks = []
    for c in YELLOW_COLUMNS:
        text = null_if_token(F.col(c))
        checks.append((untypeable(text, YELLOW_TYPES[c]), c))
    bad_column = F.coalesce(*[F.when(flag, F.lit(c)) for flag, c in checks])
    bad_value = F.coalesce(*[F.when(flag, F.col(c)) for flag, c in checks])
    return bad_column, bad_value


def checked_lines(lines: DataFrame) -> DataFrame:
    """Lines typed leniently, with the first bad column and its text; ``line`` holds the fields of a bad line as they came.

    Each field is typed once, in a projection of its own that the checks then refer to.
    """
    others = [c for c in lines.columns if c not in YELLOW_COLUMNS]
    kinds = {c: YELLOW_TYPES[c] for c in YELLOW_COLUMNS}
    texts = lines.select("*", *[null_if_token(c).alias(f"_text_{c}") for c in kinds])
    values = texts.select("*", *[typed_value(F.col(f"_text_{c}"), kind).alias(f"_value_{c}") for c, kind in kinds.items()])
    bad = {c: F.col(f"_text_{c}").isNotNull() & F.col(f"_value_{c}").isNull() for c in kinds}
    found = values.withColumn("bad_column", F.coalesce(*[F.when(flag, F.lit(c)) for c, flag in bad.items()]))
    is_bad = F.col("bad_column").isNotNull()
    return found.select(*others, *[F.col(f"_value_{c}").alias(c) for c in kinds], "bad_column",
                        F.when(is_bad, F.coalesce(*[F.when(F.col("bad_column") == c, F.col(c)) for c in kinds])).alias("bad_value"),
                        F.when(is_bad, F.struct(*YELLOW_COLUMNS)).alias("line"))


def store_checked(lines: DataFrame) -> DataFrame:
    """:func:`checked_lines`, stored, so that what follows does not type them again.

    Java leaves methods of over 8,000 bytes uncompiled; beyond that Spark shall split the code for so many fields.
    """
    with sql_settings(lines.sparkSession, spark__sql__codegen__hugeMethodLimit="8000"):
        return materialize(checked_lines(lines), "checked-lines")


def bad_lines(numbered: DataFrame) -> DataFrame:
    """Lines holding a value that cannot be typed: file, line number, first bad column and its text."""
    bad_column, bad_value = first_bad_value(numbered)
    return (numbered.select("source_file", F.col("index").alias("line_index"),
                            bad_column.alias("bad_column"), bad_value.alias("bad_value"))
            .where(F.col("bad_column").isNotNull()))


def split_typeable(numbered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed good lines, quarantined bad lines) from numbered feed lines, which are read and typed once for both."""
    checked = store_checked(numbered)
    good = checked.where(F.col("bad_column").isNull()).select("source_file", "index", *YELLOW_COLUMNS)
    bad = checked.where(F.col("bad_column").isNotNull()).select(
        "source_file", F.col("index").alias("line_index"), "bad_column", "bad_value", "line.*")
    return good, bad


def quarantine_load(lines: DataFrame, trips_path: str, quarantine_path: str) -> dict[str, int]:
    """Write typeable lines to the trip table and the others, with their reason, to quarantine.

    Lines read are counted while they are typed (an observed metric
    on the unfiltered lines), so counting costs no extra pass. Returns the
    counts read, stored and quarantined; stored plus quarantined must equal
    read or the job fails.
    """
    spark = lines.sparkSession
    numbered = row_ordinal(lines)
    observed = Observation(f"lines_read_{uuid.uuid4().hex}")
    good, bad = split_typeable(numbered.observe(observed, F.count(F.lit(1)).alias("n")))
    write_parquet(good, trips_path)
    write_parquet(bad, quarantine_path)
    read = int(observed.get["n"])
    stored = spark.read.parquet(trips_path).count()
    quarantined = spark.read.parquet(quarantine_path).count()
    if stored + quarantined != read:
        raise RuntimeError(f"lines read {read} != stored {stored} + quarantined {quarantined}")
    return {"read": read, "stored": stored, "quarantined": quarantined}


def duplicate_trip_rows(lines: DataFrame) -> DataFrame:
    """Per monthly file: lines, distinct line texts, and lines whose text also occurs in another file.

    Partial counts per (line, file) are combined map-side, so a line repeated
    many times never becomes a large group; the per-line window only sees one
    row per file holding that line.
    """
    per_file = lines.groupBy(line_key().alias("k"), "source_file").agg(F.count(F.lit(1)).alias("n"))
    files_holding = F.count(F.lit(1)).over(Window.partitionBy("k"))
    tagged = per_file.withColumn("files", files_holding)
    return tagged.groupBy("source_file").agg(
        F.sum("n").alias("line_count"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.coalesce(F.sum(F.when(F.col("files") > 1, F.col("n"))), F.lit(0)).alias("lines_in_other_files"),
    )


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """Lines that a later monthly file holds again, with both files and the months between them.

    Of most lines only the 16-byte key is grouped, with its first and last month, combined map-side; the
    text and the files are fetched for the lines found. A line in several later files has a row for each.
    The keys found are first reduced to short numbers, at most ``KEY_SLOTS``, which every task
    gets: lines without such a number are left where they are, the others meet the whole keys.
    """
    part = lambda group: F.regexp_extract("source_file", r"(\d{4})-(\d{2})", group).try_cast("int")
    keyed = lines.withColumns({"k": line_key(), "month": part(1) * 12 + part(2)}).where("month IS NOT NULL")
    months = keyed.groupBy("k").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    keys = materialize(months.where("last > first").select("k"), "redelivered")
    slot = F.pmod("k.h1", F.lit(KEY_SLOTS)).cast("int").alias("slot")
    near = keyed.select("*", slot).join(F.broadcast(keys.select(slot).distinct()), "slot", "left_semi")
    found = near.join(keys, "k", "left_semi").groupBy("k").agg(
        F.sort_array(F.collect_set(F.struct("month", "source_file"))).alias("files"), F.first(F.struct(*YELLOW_COLUMNS)).alias("line"))
    later = found.select("line", F.col("files")[0].alias("first"), F.explode("files").alias("later")).where("later.month > first.month")
    return later.select("line.*", F.col("first.source_file").alias("first_file"), F.col("later.source_file").alias("later_file"),
                        (F.col("later.month") - F.col("first.month")).alias("months_apart"))


def pickup_month_restatements(lines: DataFrame) -> DataFrame:
    """How each pickup month's trips and revenue grew with every monthly file, a trip counted in the first file that held it.

    Files follow each other by the month in their names. Lines are reduced to one for each trip
    by their keys; the running totals only see one row for each pickup month and file.
    """
    file = F.struct(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1).alias("month"), "source_file")
    firsts = (lines.groupBy(line_key().alias("k"), "tpep_pickup_datetime", "total_amount").agg(F.min(file).alias("file"))
              .select("file", "tpep_pickup_datetime", "total_amount"))
    new = (type_yellow(firsts, strict=False).where("tpep_pickup_datetime is not null")
           .groupBy(F.date_format("tpep_pickup_datetime", "yyyy-MM").alias("pickup_month"), "file")
           .agg(F.count("*").alias("new_trips"), money_sum("total_amount").alias("new_revenue")))
    so_far = Window.partitionBy("pickup_month").orderBy("file").rowsBetween(Window.unboundedPreceding, 0)
    return new.select("pickup_month", "file.source_file", "new_trips", "new_revenue",
                      F.sum("new_trips").over(so_far).alias("trips_so_far"), F.sum("new_revenue").over(so_far).alias("revenue_so_far"))


# Runners over a folder of tables.

def run_normalize_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return normalized_lines(tables.yellow_lines(spark, folder))


def run_row_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    return row_ordinal(tables.yellow_lines(spark, folder))


def _loaded_months(spark: SparkSession, folder: str) -> DataFrame:
    return tables.yellow_lines(spark, folder).where(F.col("source_file").isin(list(LOADED_MONTH_FILES)))


def run_cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cast_columns(_loaded_months(spark, folder))


def run_parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return parse_timestamps(_loaded_months(spark, folder))


def run_trip_row_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine load of the whole feed; returns the quarantined lines as stored."""
    work = work_folder(spark, "validation")
    quarantine_load(tables.yellow_lines(spark, folder), f"{work}/trips", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine").select("source_file", "line_index", "bad_column", "bad_value")


def run_duplicate_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_trip_rows(tables.yellow_lines(spark, folder))


def run_redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    return redelivered_lines(tables.all_yellow_lines(spark, folder))


def run_pickup_month_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return pickup_month_restatements(tables.all_yellow_lines(spark, folder))


# The same results stated as DuckDB SQL over the raw tables as views.

_SPELLINGS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)

NORMALIZE_NULLS_SQL = "SELECT source_file, " + ", ".join(
    f"CASE WHEN {c} IN ({_SPELLINGS}) THEN NULL ELSE {c} END AS {c}" for c in YELLOW_COLUMNS
) + " FROM yellow_trips_raw"

_LOADED_MONTHS_SQL = ", ".join(f"'{f}'" for f in LOADED_MONTH_FILES)

CAST_COLUMNS_SQL = ("SELECT source_file, " + ", ".join(typed_sql(c) for c in YELLOW_NON_TIME_COLUMNS)
                    + f" FROM yellow_trips_raw WHERE source_file IN ({_LOADED_MONTHS_SQL})")

PARSE_TIMESTAMPS_SQL = ("SELECT source_file, " + ", ".join(typed_sql(c) for c in YELLOW_TIME_COLUMNS)
                        + f" FROM yellow_trips_raw WHERE source_file IN ({_LOADED_MONTHS_SQL})")

DUPLICATE_TRIP_ROWS_SQL = (
    "WITH c AS (SELECT source_file, " + ", ".join(YELLOW_COLUMNS) + ", COUNT(*) AS n FROM yellow_trips_raw "
    "GROUP BY ALL), f AS (SELECT source_file, n, COUNT(*) OVER (PARTITION BY " + ", ".join(YELLOW_COLUMNS)
    + ") AS files FROM c) SELECT source_file, SUM(n) AS line_count, COUNT(*) AS distinct_lines, "
    "SUM(CASE WHEN files > 1 THEN n ELSE 0 END) AS lines_in_other_files FROM f GROUP BY 1")

_ALL_LINES_SQL = "SELECT * FROM yellow_trips_raw UNION ALL BY NAME SELECT * FROM yellow_late_files_raw"

PICKUP_MONTH_RESTATEMENTS_SQL = f"""
WITH l AS ({_ALL_LINES_SQL}), t AS (SELECT {', '.join(YELLOW_COLUMNS)}, MIN(source_file) AS source_file FROM l GROUP BY ALL),
y AS (SELECT source_file, {typed_sql('tpep_pickup_datetime')}, {typed_sql('total_amount')} FROM t),
n AS (SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, source_file, COUNT(*) AS new_trips, SUM(total_amount) AS new_revenue
      FROM y WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(SUM(new_trips) OVER w AS BIGINT) AS trips_so_far, SUM(new_revenue) OVER w AS revenue_so_far
FROM n WINDOW w AS (PARTITION BY pickup_month ORDER BY source_file)"""
