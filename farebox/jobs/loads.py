"""Load jobs: monthly CSV into a table, the fact-and-lookup load, month-by-month growth.

A monthly load is one plan: CSV scan (text, bound by header names) -> exact line
ordinal -> spread over the cores (a gzip file is one scan task) -> typing by
name -> one write. No row passes through Python. A value
that cannot be typed raises inside the write, so the job fails rather than
storing a NULL in its place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farebox.functions.casting import type_yellow
from farebox.functions.nulls import nan_to_null
from farebox.schemas import YELLOW_COLUMNS, yellow_typed_schema
from farebox.sinks.tables import append_table, create_empty_table, read_jdbc, replace_table, write_jdbc
from farebox.sources.files import month_paths, read_csv_inferred, read_csv_text, read_month_files, spread

DEFAULT_TARGET = "yellow_taxi_data"
DEFAULT_CHUNK = 100_000


def month_file(prefix: str, year: int, month: int) -> str:
    return month_paths(prefix, year, [month])[0]


def read_month(spark: SparkSession, prefix: str, year: int = 2021, month: int = 1) -> DataFrame:
    """One month's file, strictly typed, led by its 0-based line ordinal ``index``."""
    lines = spread(read_csv_text(spark, month_file(prefix, year, month), ordinal="index"))
    return type_yellow(lines, strict=True, order=["index"])


def load_month(spark: SparkSession, prefix: str, year: int = 2021, month: int = 1,
               target: str = DEFAULT_TARGET, chunk_size: int = DEFAULT_CHUNK,
               location: str | None = None) -> int:
    """Replace ``target`` with one month's typed lines and their ordinal; return lines written.

    The target is dropped and recreated with the typed schema first, then every
    line is appended with its ordinal. ``chunk_size`` bounds the rows per output
    file and never changes the rows. A rerun after a failure gives the same
    table as one clean run.
    """
    typed = read_month(spark, prefix, year, month)
    create_empty_table(typed, target, location)
    observed = Observation(f"load_{uuid.uuid4().hex}")
    rows = typed.observe(observed, F.count(F.lit(1)).alias("rows"))
    append_table(rows, target, max_records_per_file=chunk_size)
    return int(observed.get["rows"])


def load_month_to_database(spark: SparkSession, prefix: str, url: str, table: str = DEFAULT_TARGET,
                           properties: dict[str, str] | None = None, year: int = 2021, month: int = 1,
                           batch_size: int = DEFAULT_CHUNK, connections: int | None = None) -> DataFrame:
    """Replace a database table with one month's typed lines and ordinal, then read it back.

    Rows are inserted in batches of ``batch_size`` by at most ``connections``
    concurrent writers; the table (schema included) is dropped and recreated.
    Zoneless timestamps are read back without time-zone shift.
    """
    typed = read_month(spark, prefix, year, month)
    write_jdbc(typed, url, table, properties, mode="overwrite", batch_size=batch_size, connections=connections)
    return read_jdbc(spark, url, f"SELECT * FROM {table}", properties)


def schema_ddl(spark: SparkSession, prefix: str, year: int = 2021, month: int = 1) -> str:
    """The DDL of a loaded month's table (``index`` then the file's columns)."""
    return read_month(spark, prefix, year, month).schema.toDDL()


def load_audit(spark: SparkSession, prefix: str, year: int = 2021, months: Iterable[int] = range(1, 6),
               target: str = DEFAULT_TARGET, location: str | None = None) -> DataFrame:
    """Load each month in turn and compare lines written with rows stored right after."""
    rows = []
    for m in months:
        written = load_month(spark, prefix, year, m, target, location=location)
        stored = spark.table(target).count()
        rows.append((f"{year}-{m:02d}", written, stored, written == stored))
    return spark.createDataFrame(rows, "source_month string, rows_read bigint, rows_stored bigint, matches boolean")


def load_star(spark: SparkSession, trips_parquet: str, zones_csv: str,
              trips_table: str = "green_taxi_data", zones_table: str = "zones",
              trips_location: str | None = None, zones_location: str | None = None,
              verbose: bool = True) -> DataFrame:
    """Replace the trip table from Parquet and the zone table from CSV with inferred types.

    Returns one row per table with the rows stored.
    """
    trips = nan_to_null(spark.read.parquet(trips_parquet))
    zones = read_csv_inferred(spark, zones_csv)
    if verbose:
        for name, df in ((trips_table, trips), (zones_table, zones)):
            print(f"{name}: {df.count()} rows")
            for f in df.schema.fields:
                print(f"  {f.name}: {f.dataType.simpleString()}")
    replace_table(trips, trips_table, trips_location)
    replace_table(zones, zones_table, zones_location)
    rows = [(trips_table, spark.table(trips_table).count()), (zones_table, spark.table(zones_table).count())]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def accumulated_schema():
    s = yellow_typed_schema()
    return s.add("pickup_date", "date").add("source_month", "string")


def load_into_months(spark: SparkSession, prefix: str, year: int, month: int | Iterable[int],
                     location: str) -> None:
    """Write one month's file into the month-partitioned table at ``location``.

    Dynamic partition overwrite replaces only the ``source_month`` partitions
    the job writes, and only when the job commits: a failed load (for example
    a month holding untypeable values) leaves the table as it was. The month
    comes from the file name, so a late pickup stays with the file it came in.

    Several months given together are written by one job (a backfill): each
    file is read by its own task and all their partitions are replaced together.

    Each file also stores ``pickup_date`` and is sorted by pickup time: Parquet
    row-group statistics on a DATE column let a one-day filter skip the rest of
    the table (statistics on zoneless timestamps are not used for skipping).
    """
    months = [month] if isinstance(month, int) else list(month)
    typed = read_month_files(spark, prefix, year, months, strict=True, spread_rows=True)
    rows = typed.select(*YELLOW_COLUMNS, F.to_date("tpep_pickup_datetime").alias("pickup_date"), "source_month")
    # Leading with the partition column keeps this order through the partitioned write.
    (rows.sortWithinPartitions("source_month", "pickup_date", "tpep_pickup_datetime").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("source_month").parquet(location))


def accumulate_months(spark: SparkSession, prefix: str, location: str, year: int = 2021,
                      months: Iterable[int] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Grow one table month by month; loading a month again replaces only that month."""
    for m in months:
        load_into_months(spark, prefix, year, m, location)
    return read_accumulated(spark, location)


def read_accumulated(spark: SparkSession, location: str, with_pickup_date: bool = False) -> DataFrame:
    """The month-partitioned table: ``source_month`` then the typed columns.

    ``with_pickup_date`` keeps the stored pickup date for filters that should
    skip data (see :func:`farebox.plans.loaded_checks.trips_on_date`).
    """
    df = spark.read.schema(accumulated_schema()).parquet(location)
    extra = ["pickup_date"] if with_pickup_date else []
    return df.select("source_month", *YELLOW_COLUMNS, *extra)


__all__ = [
    "DEFAULT_CHUNK",
    "DEFAULT_TARGET",
    "accumulate_months",
    "load_audit",
    "load_into_months",
    "load_month",
    "load_month_to_database",
    "load_star",
    "read_accumulated",
    "read_month",
    "schema_ddl",
]


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m farebox.jobs.loads month|months|star ...``."""
    import argparse

    parser = argparse.ArgumentParser(prog="farebox.jobs.loads", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    month = sub.add_parser("month", help="replace a table with one month's file")
    month.add_argument("--prefix", required=True)
    month.add_argument("--year", type=int, default=2021)
    month.add_argument("--month", type=int, default=1)
    month.add_argument("--target", default=DEFAULT_TARGET)
    month.add_argument("--chunk-size", type=int, default=DEFAULT_CHUNK)
    month.add_argument("--location")
    months = sub.add_parser("months", help="load months into a month-partitioned table")
    months.add_argument("--prefix", required=True)
    months.add_argument("--location", required=True)
    months.add_argument("--year", type=int, default=2021)
    months.add_argument("--months", type=int, nargs="+", required=True)
    star = sub.add_parser("star", help="replace the trip table (Parquet) and zone table (CSV)")
    star.add_argument("--trips", required=True)
    star.add_argument("--zones", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"farebox-{args.job}").getOrCreate()
    if args.job == "month":
        n = load_month(spark, args.prefix, args.year, args.month, args.target, args.chunk_size, args.location)
        print(f"{args.target}: {n} lines written")
    elif args.job == "months":
        for m in args.months:
            load_into_months(spark, args.prefix, args.year, m, args.location)
        print(f"{args.location}: months {args.months} loaded")
    else:
        load_star(spark, args.trips, args.zones).show()


if __name__ == "__main__":
    main()


def store_typed_feed(lines: DataFrame, location: str) -> None:
    """Type the whole feed once (leniently) and store it for the reports.

    The yellow reports accept any leniently typed frame; on a large feed it is
    cheaper to parse the text once into Parquet, partitioned by the month of
    the file each line came in and sorted by pickup within each file (with a
    DATE ``pickup_date`` for row-group skipping), than to parse it per report.
    """
    typed = type_yellow(spread(lines), strict=False)
    month = F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)
    rows = typed.select("source_file", *YELLOW_COLUMNS,
                        F.to_date("tpep_pickup_datetime").alias("pickup_date"), month.alias("source_month"))
    (rows.sortWithinPartitions("source_month", "pickup_date", "tpep_pickup_datetime")
     .write.mode("overwrite").partitionBy("source_month").parquet(location))


def read_typed_feed(spark: SparkSession, location: str) -> DataFrame:
    """The stored typed feed: ``source_file`` then the typed columns, as the reports expect."""
    return spark.read.parquet(location).select("source_file", *YELLOW_COLUMNS)
