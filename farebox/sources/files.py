"""File sources: monthly CSV feeds, Parquet trip files and CSV lookups.

CSV is always read as text under the header's own names and typed afterwards by
name (see :mod:`farebox.functions.casting`). Spark binds a declared CSV schema
by *position*, so a file with reordered columns would silently swap values;
reading text first avoids that. Files whose headers differ are read apart and
combined with ``unionByName``.

A large file can also be delivered as a folder of its name that holds its parts, each with the
header, in the order of their names. A compressed file is read by one task, its parts by many.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.casting import type_yellow
from farebox.functions.nulls import nan_to_null, normalize_nulls
from farebox.schemas import ZONE_TEXT_COLUMNS
from farebox.sources.ordinal import with_ordinal
from farebox.sources.storage import first_line, first_records

# Name of a monthly yellow file: year and zero-padded month.
MONTH_FILE = "yellow_tripdata_{year}-{month:02d}.csv.gz"
_MONTH_IN_NAME = r"(\d{4}-\d{2})"


def _csv_reader(spark: SparkSession):
    # escape='"' reads a doubled quote inside a quoted field as one quote.
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("escape", '"').option("mode", "FAILFAST"))


def _header_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        headers = []
        for p in batch["path"]:
            headers.append(next(csv.reader([first_line(p)]), []))
        yield pd.DataFrame({"path": batch["path"], "header": headers})


def csv_headers(spark: SparkSession, paths: Sequence[str]) -> dict[str, tuple[str, ...]]:
    """The header of each CSV file, read in Spark tasks (first line only, any codec).

    One small job for any number of files; a missing file fails it.
    """
    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    tasks = listing.repartition(min(len(paths), spark.sparkContext.defaultParallelism))
    rows = tasks.mapInPandas(_header_rows, "path string, header array<string>").collect()
    return {r.path: tuple(r.header) for r in rows}


def last_name(path: Column) -> Column:
    """The file or folder name at the end of a path as Spark reports it, where blanks and the like are escaped."""
    name = F.substring_index(path, "/", -1)
    # This runs for every line, and decoding takes far longer than a look for what needs it.
    return F.when(F.contains(name, F.lit("%")), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))).otherwise(name)


def folder_of(path: Column) -> Column:
    """The path of the folder around a file, empty if the path names none."""
    return path.substr(F.lit(1), F.length(path) - F.length(F.substring_index(path, "/", -1)) - 1)


def delivered_file(path: Column, names: Sequence[str]) -> Column:
    """The delivered file that a scanned one belongs to: the folder around it if that has one of the ``names``, else the file itself."""
    folder = folder_of(path)
    return F.when(last_name(folder).isin(list(names)), folder).otherwise(path)


def read_csv_text(spark: SparkSession, paths: Sequence[str] | str, file_column: str | None = None,
                  ordinal: str | None = None) -> DataFrame:
    """Read CSV files with a header as text columns named by each file's header.

    ``paths`` are files, or folders with the parts of one file; files whose headers
    differ are read apart and combined by name. ``file_column`` adds the file name each line came from; ``ordinal``
    adds the line's 0-based position within its file. An empty field reads as ``""``.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    headers = csv_headers(spark, path_list)
    by_header: dict[tuple[str, ...], list[str]] = {}
    for p in path_list:
        by_header.setdefault(headers[p], []).append(p)
    frames = []
    for header, group in by_header.items():
        # The header is known, so Spark need not read it again to name the columns;
        # the schema lists the file's own names in the file's own order.
        schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
        # CSV cannot tell an empty field from a missing one; both read as the empty text.
        # A part whose own header differs from that of its file fails instead of being misread.
        df = text_as_read(_csv_reader(spark).schema(schema).option("enforceSchema", False).csv(group), header)
        names = [p.rstrip("/").rsplit("/", 1)[-1] for p in group]
        if file_column:
            df = df.withColumn(file_column, last_name(delivered_file(F.col("_metadata.file_path"), names)))
        if ordinal:
            df = with_ordinal(df, name=ordinal, whole=lambda path, names=names: delivered_file(path, names))
        frames.append(df)
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def text_as_read(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Empty CSV fields as the empty text (Spark's reader yields NULL for them)."""
    cols = set(columns)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def month_paths(prefix: str, year: int, months: Iterable[int]) -> list[str]:
    """Paths of the monthly yellow files under ``prefix`` for the given year and months."""
    return [f"{prefix.rstrip('/')}/{MONTH_FILE.format(year=year, month=m)}" for m in months]


def month_of_file(file_name: F.Column) -> F.Column:
    """``YYYY-MM`` taken from a monthly file name, never from the trips inside."""
    return F.regexp_extract(file_name, _MONTH_IN_NAME, 1)


def spread(df: DataFrame, file_column: str | None = None, n_files: int = 1) -> DataFrame:
    """Spread rows over the cluster's cores when the scan has far fewer tasks.

    A gzip file is read by one task; once each line carries what it needs from
    the scan (its file, its ordinal), a round-robin repartition lets typing and
    writing run on many cores. Each scan task is split at most 64 ways, so a
    single month on a large cluster becomes a few dozen sizeable tasks rather
    than thousands of tiny ones. The lines of several files are dealt by file, each to
    its share of the tasks, so that not every task writes a part of every file's output.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = df.rdd.getNumPartitions()
    target = min(cores, 64 * parts)
    if parts * 2 > target:
        return df
    if file_column is None or n_files == 1:
        return df.repartition(target)
    return df.repartition(target, file_column, F.monotonically_increasing_id() % max(1, target // n_files))


def read_yellow_csv(spark: SparkSession, paths: Sequence[str] | str, strict: bool = True,
                    ordinal: str | None = None, file_column: str | None = None,
                    spread_rows: bool = False) -> DataFrame:
    """Typed yellow trips from CSV files, bound by column name.

    Undeclared columns are kept as text ahead of the declared ones.
    ``spread_rows`` repartitions few-task scans before typing (see :func:`spread`).
    """
    raw = read_csv_text(spark, paths, file_column=file_column, ordinal=ordinal)
    if spread_rows:
        raw = spread(raw, file_column, 1 if isinstance(paths, str) else len(paths))
    lead = ([ordinal] if ordinal else []) + ([file_column] if file_column else [])
    typed = type_yellow(raw, strict=strict)
    return typed.select(*lead, *[c for c in typed.columns if c not in lead])


def read_month_files(spark: SparkSession, prefix: str, year: int, months: Iterable[int],
                     strict: bool = True, spread_rows: bool = False) -> DataFrame:
    """Typed lines of the monthly files for ``year`` and ``months`` under ``prefix``.

    Each row carries ``source_month`` (``YYYY-MM``) from its file name. Only the
    named files are read; a missing month fails the read.
    """
    paths = month_paths(prefix, year, months)
    df = read_yellow_csv(spark, paths, strict=strict, file_column="_source_file", spread_rows=spread_rows)
    return df.select(month_of_file(F.col("_source_file")).alias("source_month"),
                     *[c for c in df.columns if c != "_source_file"])


def read_parquet_table(spark: SparkSession, path: str) -> DataFrame:
    """All rows and columns of a Parquet file or folder, NaN read as NULL."""
    return nan_to_null(spark.read.parquet(path))


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The typed zone lookup (Parquet), with null spellings in its text read as NULL."""
    df = spark.read.parquet(path)
    return normalize_nulls(df, [c for c in ZONE_TEXT_COLUMNS if c in df.columns])


def infer_types(df: DataFrame) -> dict[str, str]:
    """Pick a type per text column from all of its non-NULL values, in one aggregate.

    A column whose values are all whole numbers written as digits (optional sign)
    is ``bigint``; otherwise, if all parse as numbers, ``double``; otherwise (and
    when the column holds no value) ``string``. Dates stay text.
    """
    int_re = r"^[+-]?[0-9]+$"
    aggs = []
    for c in df.columns:
        v = F.col(c)
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.count_if(v.rlike(int_re)).alias(f"{c}__int"),
            F.count_if(v.try_cast("double").isNotNull()).alias(f"{c}__num"),
            F.count_if(v.rlike(int_re) & v.try_cast("bigint").isNull()).alias(f"{c}__long"),
        ]
    stats = df.agg(*aggs).first()
    kinds = {}
    for c in df.columns:
        n, n_int, n_num = stats[f"{c}__n"], stats[f"{c}__int"], stats[f"{c}__num"]
        if n == 0 or stats[f"{c}__long"]:  # whole numbers too long for a type that keeps every digit
            kinds[c] = "string"
        elif n_int == n:
            kinds[c] = "bigint"
        elif n_num == n:
            kinds[c] = "double"
        else:
            kinds[c] = "string"
    return kinds


def apply_types(df: DataFrame, kinds: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c).try_cast(kinds[c]).alias(c) if kinds[c] != "string" else F.col(c)
                       for c in df.columns])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header, null spellings as NULL, types inferred from every row."""
    text = normalize_nulls(read_csv_text(spark, path))
    return apply_types(text, infer_types(text))


def sample_types(spark: SparkSession, path: str, n: int = 100) -> DataFrame:
    """Types inferred from the first ``n`` lines of a CSV file, in file order.

    Output: ``column_name``, ``data_type``, ``non_null_count`` within the sample.
    A Spark task reads just the header and the first ``n`` records (any codec),
    so the cost does not grow with the file; the inference is one aggregate.
    """
    header = list(csv_headers(spark, [path])[path])
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header])

    def head(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p in batch["path"]:
                records = first_records(p, n)[1:]
                yield pd.DataFrame([r + [""] * (len(header) - len(r)) for r in records], columns=header)

    listing = spark.createDataFrame([(path,)], "path string")
    lines = normalize_nulls(listing.mapInPandas(head, schema))
    kinds = infer_types(lines)
    counts = lines.agg(*[F.count(c).alias(c) for c in header]).first()
    rows = [(c, kinds[c], int(counts[c])) for c in header]
    return spark.createDataFrame(rows, "column_name string, data_type string, non_null_count bigint")


def numbered_lines(df: DataFrame, group: str = "source_file", name: str = "index") -> DataFrame:
    """Number the lines of each ``group`` value from 0 in scan order, text untouched."""
    return with_ordinal(df, name=name, by=[group])


__all__ = [
    "MONTH_FILE",
    "apply_types",
    "delivered_file",
    "folder_of",
    "infer_types",
    "last_name",
    "month_of_file",
    "month_paths",
    "numbered_lines",
    "read_csv_inferred",
    "read_csv_text",
    "read_month_files",
    "read_parquet_table",
    "read_yellow_csv",
    "read_zone_lookup",
    "sample_types",
    "spread",
    "text_as_read",
]
