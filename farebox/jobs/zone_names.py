"""A small table with declared columns, filled from the zone lookup and read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.tables import table_path
from farebox.session import work_folder
from farebox.sinks.tables import create_table, insert_rows

NAME_LENGTH = 50


def storable_names(zones: DataFrame) -> DataFrame:
    """``id`` and ``name`` of the zones that fit INTEGER and VARCHAR(50) unchanged; blanks beyond the end may be cut."""
    fits_id = F.expr("try_cast(LocationID AS INT)").isNotNull() | F.col("LocationID").isNull()
    beyond = F.rtrim(F.substring("Zone", NAME_LENGTH + 1, 2**31 - 1))
    return (zones.where(fits_id & F.coalesce(beyond == "", F.lit(True)))
            .select(F.col("LocationID").cast("int").alias("id"), F.col("Zone").alias("name")))


def table_round_trip(zones: DataFrame) -> DataFrame:
    """Create table ``test``, insert the zone names and read them back.

    Each run works in a database of its own, so it meets no rows of an earlier run
    and replaces no table of anyone else.
    """
    spark = zones.sparkSession
    database = f"zone_names_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{work_folder(spark, 'zone-names')}'")
    create_table(spark, f"{database}.test", f"id INTEGER, name VARCHAR({NAME_LENGTH})")
    insert_rows(storable_names(zones), f"{database}.test")
    return spark.table(f"{database}.test")


def run_table_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return table_round_trip(spark.read.parquet(table_path(folder, "taxi_zones")))
