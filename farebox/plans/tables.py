"""Readers for a folder of trip tables, one Parquet file or folder per table.

A folder holds ``green_trips``, ``taxi_zones``, ``yellow_trips_raw`` (the yellow
CSV feed kept line by line as text, with the name of the monthly file each line
came in) and ``mounted_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.functions.casting import type_yellow
from farebox.sources.files import read_parquet_table, read_zone_lookup


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def green_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Green trips with NaN read as NULL."""
    return read_parquet_table(spark, table_path(folder, "green_trips"))


def zones(spark: SparkSession, folder: str) -> DataFrame:
    """Zone lookup with null spellings in its text read as NULL."""
    return read_zone_lookup(spark, table_path(folder, "taxi_zones"))


def yellow_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow feed lines as text: ``source_file`` and the 18 fields."""
    return spark.read.parquet(table_path(folder, "yellow_trips_raw"))


def all_yellow_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow feed lines together with those of files that were delivered late."""
    return yellow_lines(spark, folder).unionByName(spark.read.parquet(table_path(folder, "yellow_late_files_raw")))


def yellow_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every yellow line typed leniently: text that cannot be typed reads as NULL."""
    return type_yellow(yellow_lines(spark, folder), strict=False)


def mounted_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "mounted_files"))
