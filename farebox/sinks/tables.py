"""Table and file sinks: create empty, append by name, replace, Parquet export, JDBC.

Tables live in the session catalog. A ``location`` makes the table external at
that path (the usual choice on a cluster whose warehouse is shared storage).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _writer(df: DataFrame, mode: str, location: str | None):
    w = df.write.mode(mode).format("parquet")
    if location:
        w = w.option("path", location)
    return w


def create_empty_table(df: DataFrame, table: str, location: str | None = None) -> str:
    """Drop ``table`` with its rows and recreate it empty with ``df``'s schema; return the DDL."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    _writer(df.limit(0), "overwrite", location).saveAsTable(table)
    return df.schema.toDDL()


def append_table(df: DataFrame, table: str, max_records_per_file: int | None = None) -> None:
    """Append rows to an existing table, matching columns by name; duplicates stay."""
    target_cols = df.sparkSession.table(table).columns
    w = df.select(*target_cols).write.mode("append").format("parquet")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.saveAsTable(table)


def replace_table(df: DataFrame, table: str, location: str | None = None) -> None:
    """Replace a table's schema and contents with ``df``."""
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {table}")
    _writer(df, "overwrite", location).saveAsTable(table)


def publish_table(df: DataFrame, name: str) -> str:
    """Store ``df`` and let ``name`` stand for it from one moment to the next; return the stored table's own name.

    The rows go into a new table first. Then ``name``, a view, is pointed to it in one step,
    so readers always see a whole result, and a run that fails leaves the earlier one. Tables
    stored by earlier runs stay until someone drops them.
    """
    stored = f"{name}_{uuid.uuid4().hex[:12]}"
    df.write.format("parquet").saveAsTable(stored)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {stored}")
    return stored


def create_table(spark: SparkSession, table: str, columns_ddl: str, location: str | None = None) -> None:
    """Create an empty Parquet table from declared columns, e.g. ``id INT, name VARCHAR(50)``.

    Declared lengths are enforced: inserting longer text fails the insert.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {table} ({columns_ddl}) USING parquet{where}")


def insert_rows(df: DataFrame, table: str) -> None:
    """Insert rows into an existing table, matching columns by name."""
    spark = df.sparkSession
    df.select(*spark.table(table).columns).write.insertInto(table)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of Parquet files at ``path``, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def table_columns(spark: SparkSession, table: str) -> DataFrame:
    """Position (from 1), name and short type name of each column of a table."""
    fields = spark.table(table).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "overwrite", batch_size: int = 100_000, connections: int | None = None) -> None:
    """Write ``df`` to a database table; each task inserts in batches of ``batch_size`` rows.

    ``connections`` caps the number of concurrent writers (and database sessions).
    """
    out = df.coalesce(connections) if connections else df
    w = out.write.mode(mode).option("batchsize", batch_size)
    if mode == "overwrite":
        w = w.option("truncate", "false")
    w.jdbc(url, table, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Rows of a query run by the database; zoneless timestamps come back unshifted."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    reader = reader.option("preferTimestampNTZ", "true")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()

