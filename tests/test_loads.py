"""Loads from CSV files the tests write: ordinals, chunk sizes, reruns, month partitions, failures."""

import csv
import gzip
import os
import shutil

import pytest

from farebox.jobs import loads
from farebox.schemas import YELLOW_COLUMNS
from farebox.sinks import tables as sinks
from farebox.sources.files import read_csv_text, read_yellow_csv, sample_types


def _row(i, month="2021-01", passengers="1"):
    # A trip line made up for the test; fields vary with i so lines can be told apart.
    day = 1 + i % 28
    values = {c: "0.5" for c in YELLOW_COLUMNS}
    values.update(VendorID=str(1 + i % 2), passenger_count=passengers, RatecodeID="1.0",
                  store_and_fwd_flag="N", PULocationID=str(1 + i % 7), DOLocationID="5", payment_type="",
                  tpep_pickup_datetime=f"{month}-{day:02d} 10:00:{i % 60:02d}",
                  tpep_dropoff_datetime=f"{month}-{day:02d} 10:30:00", trip_distance=f"{i / 10:.2f}")
    return [values[c] for c in YELLOW_COLUMNS]


def write_month(folder, month, n, bad=None, gz=True):
    name = f"yellow_tripdata_{month}.csv" + (".gz" if gz else "")
    path = os.path.join(folder, name)
    opener = gzip.open if gz else open
    with opener(path, "wt", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(YELLOW_COLUMNS)
        for i in range(n):
            row = _row(i, month)
            if bad is not None and i == bad:
                row[YELLOW_COLUMNS.index("passenger_count")] = "1.5"
            w.writerow(row)
    return path


@pytest.fixture()
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    write_month(str(folder), "2021-01", 250)
    write_month(str(folder), "2021-02", 120)
    write_month(str(folder), "2021-06", 40, bad=17)
    return str(folder)


def test_ordinals_are_exact_whatever_the_split_size(spark, tmp_path):
    path = write_month(str(tmp_path), "2021-03", 5000, gz=False)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        df = read_csv_text(spark, path, ordinal="index")
        assert df.rdd.getNumPartitions() > 1
        rows = df.select("index", "tpep_pickup_datetime", "trip_distance").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = sorted((r["index"], r["trip_distance"]) for r in rows)
    assert got == [(i, f"{i / 10:.2f}") for i in range(5000)]


def test_load_month_replaces_with_typed_rows_and_ordinal(spark, landing, tmp_path):
    table = "loaded_month_test"
    n = loads.load_month(spark, landing, 2021, 1, table, chunk_size=100, location=str(tmp_path / "t"))
    assert n == 250
    df = spark.table(table)
    assert df.columns == ["index"] + list(YELLOW_COLUMNS)
    assert sorted(r["index"] for r in df.select("index").collect()) == list(range(250))
    assert {r.RatecodeID for r in df.select("RatecodeID").collect()} == {1}
    loads.load_month(spark, landing, 2021, 2, table, location=str(tmp_path / "t"))
    assert spark.table(table).count() == 120


def test_load_month_fails_on_untypeable_value(spark, landing, tmp_path):
    with pytest.raises(Exception):
        loads.load_month(spark, landing, 2021, 6, "loaded_month_bad", location=str(tmp_path / "bad"))


def test_accumulate_replaces_only_the_reloaded_month(spark, landing, tmp_path):
    location = str(tmp_path / "acc")
    loads.accumulate_months(spark, landing, location, 2021, (1, 2, 2))
    df = loads.read_accumulated(spark, location)
    counts = {r.source_month: r["count"] for r in df.groupBy("source_month").count().collect()}
    assert counts == {"2021-01": 250, "2021-02": 120}
    with pytest.raises(Exception):
        loads.load_into_months(spark, landing, 2021, 6, location)
    assert loads.read_accumulated(spark, location).count() == 370


def test_append_keeps_duplicates_and_matches_by_name(spark, landing, tmp_path):
    table = "append_test"
    loads.load_month(spark, landing, 2021, 2, table, location=str(tmp_path / "a"))
    typed = loads.read_month(spark, landing, 2021, 2)
    sinks.append_table(typed.select(*reversed(typed.columns)), table)
    df = spark.table(table)
    assert df.count() == 240
    assert df.groupBy("index").count().where("count != 2").count() == 0


def test_create_empty_table_and_ddl(spark, landing, tmp_path):
    ddl = sinks.create_empty_table(loads.read_month(spark, landing, 2021, 1), "empty_test", str(tmp_path / "e"))
    assert spark.table("empty_test").count() == 0
    assert ddl.startswith("index BIGINT")


def test_reordered_header_binds_by_name(spark, tmp_path):
    path = str(tmp_path / "rev.csv")
    cols = list(reversed(YELLOW_COLUMNS)) + ["extra_col"]
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(cols)
        row = dict(zip(YELLOW_COLUMNS, _row(3)))
        w.writerow([row.get(c, 'x "y", z') for c in cols])
    r = read_yellow_csv(spark, path).first()
    assert r.trip_distance == 0.3 and r.extra_col == 'x "y", z' and r.VendorID == 2


def test_sample_types_reads_first_lines_only(spark, tmp_path):
    path = write_month(str(tmp_path), "2021-04", 300)
    types = {r.column_name: (r.data_type, r.non_null_count) for r in sample_types(spark, path, 100).collect()}
    assert types["VendorID"] == ("bigint", 100)
    assert types["RatecodeID"] == ("double", 100)
    assert types["payment_type"] == ("string", 0)
    assert types["tpep_pickup_datetime"][0] == "string"


def test_chunks_split_lines_in_file_order(spark, landing):
    from farebox.plans.loaded_checks import chunk_row_counts, with_chunks
    typed = loads.read_month(spark, landing, 2021, 1)
    counts = sorted(tuple(r) for r in chunk_row_counts(typed, 100).collect())
    assert counts == [(0, 100), (1, 100), (2, 50)]
    chunked = with_chunks(typed, 100).select("chunk_id", "index").collect()
    assert all(r.chunk_id == r["index"] // 100 for r in chunked)


def test_create_and_insert_enforces_declared_length(spark, tmp_path):
    sinks.create_table(spark, "round_trip_test", "id INT, name VARCHAR(50)", str(tmp_path / "rt"))
    sinks.insert_rows(spark.createDataFrame([(1, "first row")], "id int, name string"), "round_trip_test")
    assert [tuple(r) for r in spark.table("round_trip_test").collect()] == [(1, "first row")]
    with pytest.raises(Exception):
        sinks.insert_rows(spark.createDataFrame([(2, "x" * 51)], "id int, name string"), "round_trip_test")
    assert spark.table("round_trip_test").count() == 1


def test_missing_month_fails_the_read(spark, landing):
    from farebox.sources.files import read_month_files
    with pytest.raises(Exception):
        read_month_files(spark, landing, 2021, [1, 4]).count()


def test_headers_are_read_per_file(spark, landing, tmp_path):
    from farebox.sources.files import csv_headers
    reordered = str(tmp_path / "rev.csv")
    with open(reordered, "w", newline="") as fh:
        csv.writer(fh).writerow(list(reversed(YELLOW_COLUMNS)))
    paths = [os.path.join(landing, "yellow_tripdata_2021-01.csv.gz"), reordered]
    got = csv_headers(spark, paths)
    assert got[paths[0]] == tuple(YELLOW_COLUMNS) and got[paths[1]] == tuple(reversed(YELLOW_COLUMNS))


def test_ordinals_per_group_when_groups_interleave(spark, tmp_path):
    import pandas as pd

    from farebox.sources.files import numbered_lines
    # Lines of three made-up files interleaved in one table, plus one NULL tag.
    tags = [f"f{i % 3}" for i in range(3000)] + [None]
    pdf = pd.DataFrame({"source_file": tags, "line": [str(i) for i in range(len(tags))]})
    path = str(tmp_path / "mixed.parquet")
    pdf.to_parquet(path, row_group_size=500)
    got = numbered_lines(spark.read.parquet(path)).toPandas()
    want = pdf.assign(index=pdf.groupby("source_file", dropna=False).cumcount())
    merged = got.merge(want, on="line", suffixes=("", "_want"))
    assert len(merged) == len(pdf)
    assert (merged["index"] == merged["index_want"]).all()


def test_late_pickups_stay_with_the_file_they_came_in(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    write_month(str(landing), "2021-01", 30)
    # A February file whose lines were all picked up in January (made up for the test).
    feb = os.path.join(str(landing), "yellow_tripdata_2021-02.csv.gz")
    shutil.copy(write_month(str(tmp_path), "2021-01", 12), feb)
    location = str(tmp_path / "acc")
    loads.accumulate_months(spark, str(landing), location, 2021, (1, 2))
    counts = {r.source_month: r["count"] for r in
              loads.read_accumulated(spark, location).groupBy("source_month").count().collect()}
    assert counts == {"2021-01": 30, "2021-02": 12}


def test_month_export_writes_the_whole_frame_by_default(spark, tmp_path):
    from farebox.sinks.exports import month_export
    # Twelve made-up months with ten passengers per month number.
    frame = spark.createDataFrame([(m, 10 * m) for m in range(1, 13)], "month bigint, num_passengers bigint")
    assert frame.where("month = 12").collect()[0].num_passengers == 120
    path = month_export(frame, str(tmp_path), 12, "month")
    assert path.endswith("output_12.parquet") and spark.read.parquet(path).count() == 12
    only = month_export(frame, str(tmp_path), 12, "month", only_month=True)
    assert [tuple(r) for r in spark.read.parquet(only).collect()] == [(12, 120)]


def test_command_line_loads_a_month(spark, landing, tmp_path, capsys):
    loads.main(["month", "--prefix", landing, "--month", "2", "--target", "cli_month_test",
                "--location", str(tmp_path / "cli")])
    assert "120 lines written" in capsys.readouterr().out
    assert spark.table("cli_month_test").count() == 120


def test_reports_agree_over_the_stored_typed_feed(spark, sf, tmp_path):
    from farebox.plans import tables, yellow_reports
    location = str(tmp_path / "feed")
    loads.store_typed_feed(tables.yellow_lines(spark, sf), location)
    stored = loads.read_typed_feed(spark, location)
    live = tables.yellow_trips(spark, sf)
    for report in (yellow_reports.monthly_trip_summary, yellow_reports.hourly_pickup_counts,
                   yellow_reports.stray_pickup_rows):
        one, other = (sorted(map(tuple, report(trips).collect()), key=str) for trips in (stored, live))
        # Sums and means of doubles differ in their last bits with the order of addition.
        assert all(x == (pytest.approx(y, rel=1e-9) if isinstance(y, float) else y)
                   for a, b in zip(one, other, strict=True) for x, y in zip(a, b, strict=True))


def test_star_load_prints_inputs_and_counts_rows(spark, sf, tmp_path, capsys):
    zones_csv = str(tmp_path / "zones.csv")
    spark.read.parquet(f"{sf}/taxi_zones.parquet").toPandas().to_csv(zones_csv, index=False)
    out = loads.load_star(spark, f"{sf}/green_trips.parquet", zones_csv, "star_trips_test", "star_zones_test",
                          str(tmp_path / "t"), str(tmp_path / "z"), verbose=True)
    printed = capsys.readouterr().out
    assert "star_trips_test:" in printed and "LocationID: bigint" in printed
    counts = {r.table_name: r.row_count for r in out.collect()}
    assert counts["star_zones_test"] == 265
    assert dict(spark.table("star_zones_test").dtypes)["LocationID"] == "bigint"


def test_post_load_checks_show_a_preview(spark, landing, tmp_path, capsys):
    from farebox.plans.loaded_checks import post_load_checks
    loads.load_month(spark, landing, 2021, 1, "preview_test", location=str(tmp_path / "p"))
    row = post_load_checks(spark.table("preview_test"), preview=3).first()
    assert row.trip_count == 250 and "tpep_pickup_datetime" in capsys.readouterr().out


def test_a_backfill_writes_few_files_a_month(spark, landing, tmp_path):
    loads.load_into_months(spark, landing, 2021, [1, 2], str(tmp_path / "months"))
    files = [f for f in (tmp_path / "months").rglob("*.parquet")]
    assert {f.parent.name for f in files} == {"source_month=2021-01", "source_month=2021-02"} and len(files) <= 4
    assert loads.read_accumulated(spark, str(tmp_path / "months")).count() == 370


def write_parts(folder, month, sizes):
    """A month delivered as a folder with its parts; returns its path."""
    path = os.path.join(folder, f"yellow_tripdata_{month}.csv.gz")
    os.makedirs(path)
    for k, n in enumerate(sizes):
        shutil.move(write_month(str(folder), f"{month[:-2]}{10 + k}", n), os.path.join(path, f"part-{k:05d}.csv.gz"))
    return path


def test_a_month_in_parts_is_one_file_read_by_many_tasks(spark, tmp_path):
    path = write_parts(str(tmp_path), "2021-01", [3, 40, 7])
    df = read_csv_text(spark, path, file_column="file", ordinal="index")
    rows = df.orderBy("index").select("index", "file", "trip_distance").collect()
    assert [r["index"] for r in rows] == list(range(50))
    assert {r.file for r in rows} == {"yellow_tripdata_2021-01.csv.gz"}
    assert [r.trip_distance for r in rows] == [f"{i / 10:.2f}" for n in (3, 40, 7) for i in range(n)]
    sample = {r.column_name: r.non_null_count for r in sample_types(spark, path, 10).collect()}
    assert sample["trip_distance"] == 10


def test_a_part_with_another_header_fails(spark, tmp_path):
    path = write_parts(str(tmp_path), "2021-01", [3, 4])
    with gzip.open(os.path.join(path, "part-00001.csv.gz"), "wt", newline="") as fh:
        csv.writer(fh).writerows([YELLOW_COLUMNS[::-1], _row(1)[::-1]])
    with pytest.raises(Exception):
        read_csv_text(spark, path).collect()
