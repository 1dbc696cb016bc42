"""Column catalogue of the trip feeds and the text spellings of a missing value.

Yellow trips arrive as CSV text and are typed *by column name*; green trips
and the zone lookup arrive typed (Parquet) or as a CSV lookup.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Null spellings a CSV field may hold: the empty field plus the default
# missing-value markers of the pandas CSV reader.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Yellow trip columns in file order with their declared kind.
YELLOW_DECLARED: tuple[tuple[str, str], ...] = (
    ("VendorID", "bigint"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("RatecodeID", "bigint"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
)

YELLOW_COLUMNS: tuple[str, ...] = tuple(name for name, _ in YELLOW_DECLARED)
YELLOW_TYPES: dict[str, str] = dict(YELLOW_DECLARED)
YELLOW_TIME_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
YELLOW_NON_TIME_COLUMNS = tuple(c for c in YELLOW_COLUMNS if c not in YELLOW_TIME_COLUMNS)

# Raw text layout of a yellow CSV file: every field read as text.
YELLOW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in YELLOW_COLUMNS])

GREEN_MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "cbd_congestion_fee",
    "ehail_fee",
)

ZONE_TEXT_COLUMNS = ("Borough", "Zone", "service_zone")

_SPARK_TYPES = {
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def yellow_typed_schema(with_index: bool = False) -> T.StructType:
    """Declared schema of a loaded yellow table, optionally led by the line ordinal."""
    fields = [T.StructField(c, _SPARK_TYPES[t], True) for c, t in YELLOW_DECLARED]
    if with_index:
        fields.insert(0, T.StructField("index", T.LongType(), True))
    return T.StructType(fields)
