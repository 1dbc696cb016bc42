"""Streaming jobs on monthly CSV files the test delivers in two runs, with a restart between."""

import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from farebox.streaming import ingest
from tests.test_loads import write_month, write_parts


@pytest.fixture()
def months(tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    return [write_month(str(staged), f"2021-0{m}", 50 + 10 * m) for m in range(1, 4)]


def _deliver(paths, landing):
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        shutil.copy(p, os.path.join(landing, os.path.basename(p)))


def test_load_new_files_resumes_without_loss_or_repeats(spark, months, tmp_path):
    landing, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _deliver(months[:2], landing)
    ingest.load_new_files(spark, landing, target, ckpt)
    assert spark.read.parquet(target).count() == 60 + 70
    _deliver(months[2:], landing)
    ingest.load_new_files(spark, landing, target, ckpt)
    ingest.load_new_files(spark, landing, target, ckpt)
    df = spark.read.parquet(target)
    assert df.count() == 60 + 70 + 80
    counts = {r.source_file: r["count"] for r in df.groupBy("source_file").count().collect()}
    assert counts == {"yellow_tripdata_2021-01.csv.gz": 60, "yellow_tripdata_2021-02.csv.gz": 70,
                      "yellow_tripdata_2021-03.csv.gz": 80}


def test_daily_counts_survive_restart(spark, months, tmp_path):
    landing, result, ckpt = str(tmp_path / "in"), f"counts_{uuid.uuid4().hex[:8]}", str(tmp_path / "ckpt")
    _deliver(months[:1], landing)
    ingest.daily_counts(spark, landing, result, ckpt)
    _deliver(months[1:], landing)
    ingest.daily_counts(spark, landing, result, ckpt)
    assert spark.table(result).agg(F.sum("num_trips")).first()[0] == 60 + 70 + 80


def test_dedup_drops_lines_seen_in_an_earlier_file(spark, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    first = write_month(str(staged), "2021-01", 40)
    # The second file repeats the first file's lines (the same rows written again).
    second = os.path.join(str(staged), "yellow_tripdata_2021-02.csv.gz")
    shutil.copy(first, second)
    landing, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _deliver([first], landing)
    ingest.dedup_lines(spark, landing, target, ckpt)
    _deliver([second], landing)
    ingest.dedup_lines(spark, landing, target, ckpt)
    assert spark.read.parquet(target).count() == 40


def test_windowed_pickups_drop_rows_later_than_the_watermark(spark, tmp_path):
    import datetime as dt

    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("lpep_pickup_datetime", T.TimestampNTZType()),
                           T.StructField("PULocationID", T.LongType())])
    # Made-up pickups: a first file at 10:00-10:20, a second at 13:00, then a third
    # holding 16:00 and one row back at 10:05, by then more than two hours late. A last
    # file, which arrives now, has pickups that lie in the future.
    far = dt.datetime(2088, 1, 1)
    first = [(dt.datetime(2025, 11, 3, 10, m), 7) for m in (0, 5, 14, 20)]
    second = [(dt.datetime(2025, 11, 3, 13, 0), 7)]
    third = [(dt.datetime(2025, 11, 3, 16, 0), 7), (dt.datetime(2025, 11, 3, 10, 5), 7)]
    future = [(far, 7), (far, 7)]
    landing, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, rows in enumerate((first, second, third, future)):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(str(tmp_path / f"p{i}"))
        part = next(p for p in os.listdir(tmp_path / f"p{i}") if p.endswith(".parquet"))
        os.makedirs(landing, exist_ok=True)
        shutil.copy(os.path.join(tmp_path / f"p{i}", part), os.path.join(landing, f"part{i}.parquet"))
        ingest.windowed_pickups(spark, landing, schema, target, ckpt)
    at = lambda hour, minute: dt.datetime(2025, 11, 3, hour, minute)
    out = {(r.window_start, r.window_end, r.pickups) for r in ingest.window_counts(spark, target).collect()}
    assert out == {(at(10, 0), at(10, 15), 3), (at(10, 15), at(10, 30), 1), (at(13, 0), at(13, 15), 1), (at(16, 0), at(16, 15), 1), (far, far + dt.timedelta(minutes=15), 2)}


def test_a_month_can_arrive_in_parts(spark, tmp_path):
    landing, target = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(landing)
    write_parts(landing, "2021-04", [20, 30])
    write_month(landing, "2021-05", 10)
    ingest.load_new_files(spark, landing, target, str(tmp_path / "ckpt"))
    counts = {r.source_file: r["count"] for r in spark.read.parquet(target).groupBy("source_file").count().collect()}
    assert counts == {"yellow_tripdata_2021-04.csv.gz": 50, "yellow_tripdata_2021-05.csv.gz": 10}
