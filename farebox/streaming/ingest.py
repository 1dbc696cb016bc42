"""Incremental loads and running aggregates over files arriving in a landing folder.

Every job is a Structured Streaming query run with ``trigger(availableNow=True)``:
it processes whatever has arrived since the last run and stops, so a scheduler
can start it after each delivery. Progress (and, for aggregates and
de-duplication, state) lives in the checkpoint folder the caller names, which
is what makes a stop and restart lose nothing and repeat nothing:

* appends go to a file sink, whose commit log makes each micro-batch land once;
* running aggregates are kept in checkpointed state; after each micro-batch the full
  current result is stored and takes the place of the one before in a single step;
* de-duplication keeps a 128-bit key of every line seen in (RocksDB) state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.casting import type_yellow
from farebox.functions.nulls import nan_to_null
from farebox.operators.relational import money_sum
from farebox.plans.feed_quality import line_key
from farebox.schemas import YELLOW_COLUMNS, YELLOW_TEXT_SCHEMA
from farebox.session import sql_settings
from farebox.sinks.tables import publish_table
from farebox.sources.files import folder_of, last_name

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _epoch_ntz() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _as_wall_clock(instant: F.Column) -> F.Column:
    """Back from a UTC-read instant to the zoneless wall-clock timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())


#: Spark skips files much older than the newest one seen unless this age is long.
ANY_AGE = "36500d"
#: Most file bytes of one micro-batch, so that its tasks do not grow with what has piled up.
BATCH_BYTES = 1 << 30


def yellow_text_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving yellow CSV files as text lines, with the name of the file each came in.

    The schema is fixed (a stream cannot infer one per file); ``enforceSchema``
    off makes a file whose header disagrees with it fail instead of binding
    values to the wrong columns. A large file can arrive as a folder of its name with
    its parts, which many tasks then read.
    """
    reader = (spark.readStream.schema(YELLOW_TEXT_SCHEMA).option("header", True)
              .option("enforceSchema", False).option("escape", '"')
              .option("mode", "FAILFAST").option("maxFileAge", ANY_AGE).option("recursiveFileLookup", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    df = reader.csv(landing)
    path = F.col("_metadata.file_path")
    folder = last_name(folder_of(path))
    return df.select(F.when(folder == landing.rstrip("/").rsplit("/", 1)[-1], last_name(path)).otherwise(folder).alias("source_file"),
                     *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in YELLOW_COLUMNS])


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def load_new_files(spark: SparkSession, landing: str, target: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Append each newly arrived monthly file, typed by name, to the table at ``target``."""
    typed = type_yellow(yellow_text_stream(spark, landing, max_files_per_trigger), strict=True)
    _run(typed.writeStream.format("parquet").option("path", target)
         .option("checkpointLocation", checkpoint).outputMode("append"))


def _publish_as(name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        publish_table(batch, name)
    return write


def daily_counts(spark: SparkSession, landing: str, result: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Running trip counts per pickup date over every arrived file (lenient typing), published as the view ``result``."""
    trips = type_yellow(yellow_text_stream(spark, landing, max_files_per_trigger), strict=False)
    counts = (trips.where(F.col("tpep_pickup_datetime").isNotNull())
              .groupBy(F.to_date("tpep_pickup_datetime").alias("trip_date"))
              .agg(F.count(F.lit(1)).alias("num_trips")))
    _run(counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(_publish_as(result)))


def zone_revenue(spark: SparkSession, source: str, schema: T.StructType, result: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Running trips and revenue per pickup zone over arriving Parquet trip files, published as the view ``result``."""
    trips = nan_to_null(spark.readStream.schema(schema).option("maxFileAge", ANY_AGE).option("maxFilesPerTrigger", max_files_per_trigger or 1000)
                        .parquet(source))
    totals = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"),
                                                money_sum("total_amount").alias("revenue"))
    _run(totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(_publish_as(result)))


def dedup_lines(spark: SparkSession, landing: str, target: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> None:
    """Append only the first occurrence of each line text (any file, any run) to ``target``.

    State holds a 16-byte key per distinct line in RocksDB, spread over the
    shuffle partitions by key, so it scales with distinct lines, not memory.
    """
    lines = yellow_text_stream(spark, landing, max_files_per_trigger)
    keyed = lines.select(line_key().alias("line_key"), *YELLOW_COLUMNS)
    firsts = keyed.dropDuplicates(["line_key"]).select(*YELLOW_COLUMNS)
    with sql_settings(spark, spark__sql__streaming__stateStore__providerClass=ROCKSDB):
        _run(firsts.writeStream.format("parquet").option("path", target)
             .option("checkpointLocation", checkpoint).outputMode("append"))


def windowed_pickups(spark: SparkSession, source: str, schema: T.StructType, target: str, checkpoint: str,
                     window: str = "15 minutes", watermark: str = "2 hours",
                     max_files_per_trigger: int | None = 1) -> None:
    """Pickups per zone in event-time windows; rows later than the watermark are dropped.

    Each run appends the new counts of every window that grew to ``target``, so the last windows
    are there as well; :func:`window_counts` reads the current ones. A pickup dated after its
    file arrived counts in its own window but moves the watermark no further than that arrival.
    """
    trips = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE).option("maxFilesPerTrigger", max_files_per_trigger or 1000).parquet(source)
    # Event time must be an instant: read the wall clock as if it were UTC, which
    # keeps every window exactly 15 wall-clock minutes whatever the session zone.
    stated = F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), F.col("lpep_pickup_datetime")))
    counts = (trips.select(F.least(stated, "_metadata.file_modification_time").alias("event_time"), F.window(stated, window).alias("own"), "PULocationID")
              .withWatermark("event_time", watermark)
              .groupBy(F.window("event_time", window).alias("counted"), "own", "PULocationID")
              .agg(F.count(F.lit(1)).alias("pickups"))
              .select(_as_wall_clock(F.col("own.start")).alias("window_start"), _as_wall_clock(F.col("own.end")).alias("window_end"),
                      "PULocationID", "pickups", F.col("counted.start").alias("counted_in")))
    _run(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda batch, batch_id: batch.write.mode("append").parquet(target)))


def window_counts(spark: SparkSession, target: str) -> DataFrame:
    """The current count of each window and zone. Counts only grow, so the largest is the latest, also if a batch was written twice."""
    keys = ["window_start", "window_end", "PULocationID"]
    return spark.read.parquet(target).groupBy(*keys, "counted_in").agg(F.max("pickups").alias("pickups")).groupBy(*keys).agg(F.sum("pickups").alias("pickups"))
