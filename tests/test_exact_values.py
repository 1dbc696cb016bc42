"""Values that must be neither lost nor changed; all rows are made up for the tests."""

import math
import os

from pyspark.sql import functions as F

from farebox.functions.casting import double_value, integer_value, timestamp_value
from farebox.operators.graph import connected_components
from farebox.operators.relational import money_sum
from farebox.operators.sketches import approx_fare_quantiles
from farebox.sources.files import infer_types
from farebox.streaming.ingest import zone_revenue


def test_sums_keep_small_and_infinite_amounts(spark):
    add = lambda values: spark.createDataFrame([(v,) for v in values], "x double").agg(money_sum("x")).first()[0]
    assert abs(add([0.004] * 1000 + [5.0]) - 9.0) < 1e-9
    assert add([5.0, 1e17]) == 1e17 + 5.0 and add([5.0, math.inf]) == math.inf and add([None]) is None


def test_only_whole_forms_are_typed(spark):
    rows = spark.createDataFrame([(t,) for t in ("2021", "2021-06-15", "2021-06-15 10:00:00", "1.5d", "1.5", "1.00000000001", "1.0")], "t string")
    typed = {r.t: (r.n, r.x, r.at is not None) for r in rows.select("t", integer_value("t").alias("n"), double_value("t").alias("x"), timestamp_value("t").alias("at")).collect()}
    assert typed == {"2021": (2021, 2021.0, False), "2021-06-15": (None, None, False), "2021-06-15 10:00:00": (None, None, True), "1.5d": (None, None, False),
                     "1.5": (None, 1.5, False), "1.00000000001": (None, 1.00000000001, False), "1.0": (1, 1.0, False)}


def test_long_ids_stay_text(spark):
    assert infer_types(spark.createDataFrame([("1" * 25, "7")], "id string, n string")) == {"id": "string", "n": "bigint"}


def test_a_file_without_amounts_keeps_its_row(spark):
    rows = spark.createDataFrame([("a", 1.0), ("b", None)], "source_file string, total_amount double")
    assert {r.source_file: r.p50 for r in approx_fare_quantiles(rows).collect()} == {"a": 1.0, "b": None}


def test_a_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(12)], "PULocationID long, DOLocationID long")
    assert connected_components(chain).agg(F.countDistinct(F.col(connected_components(chain).columns[1]))).first()[0] == 1


def test_streams_read_files_with_old_dates(spark, tmp_path):
    rows = spark.createDataFrame([(1, 2.0)], "PULocationID long, total_amount double")
    for age, name in ((0, "new"), (40 * 86_400, "old")):
        rows.coalesce(1).write.parquet(str(tmp_path / name))
        part = next((tmp_path / name).glob("part-*"))
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / f"{name}.parquet").write_bytes(part.read_bytes())
        stamp = os.path.getmtime(part) - age
        os.utime(tmp_path / "in" / f"{name}.parquet", (stamp, stamp))
        zone_revenue(spark, str(tmp_path / "in"), rows.schema, "revenue_of_old_files", str(tmp_path / "state"))
    assert spark.table("revenue_of_old_files").first().trips == 2
