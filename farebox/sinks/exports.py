"""Parameterised Parquet exports: ``output_{month}.parquet``, replaced on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans import tables
from farebox.session import work_folder
from farebox.sinks.tables import write_parquet


def export_path(prefix: str, month: int) -> str:
    return f"{prefix.rstrip('/')}/output_{month}.parquet"


def month_export(df: DataFrame, prefix: str, month: int, month_column: str | None = None,
                 only_month: bool = False) -> str:
    """Write ``df`` to ``output_{month}.parquet`` under ``prefix``, replacing it; return the path.

    The whole frame is exported unless ``only_month`` is set, in which case only
    the rows whose ``month_column`` equals ``month`` are written.
    """
    out = df.where(F.col(month_column) == month) if only_month and month_column else df
    path = export_path(prefix, month)
    write_parquet(out, path)
    return path


def run_parquet_sink(spark: SparkSession, folder: str, month: int = 11) -> DataFrame:
    """Export the green trips twice to the same path and read back what is stored."""
    prefix = work_folder(spark, "exports")
    trips = tables.green_trips(spark, folder)
    month_export(trips, prefix, month)
    path = month_export(trips, prefix, month)
    return spark.read.parquet(path)
