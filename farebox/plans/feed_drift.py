"""Compare each monthly file with the one before it, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.ordered import running_totals
from farebox.plans import tables
from farebox.plans.yellow_reports import typed_sql
from farebox.session import materialize
from farebox.sources.files import month_of_file

AMOUNTS = ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge")


def monthly_value_drift(trips: DataFrame, columns: Sequence[str] = AMOUNTS) -> DataFrame:
    """Per file and column: the change in the share of missing values, and the largest gap between the two value distributions.

    The gap is the largest difference, over all values, between the shares of the files'
    values up to it. Lines are counted for each file, column and value; both files' counts
    are then added up together from value to value, range by range.
    """
    values = materialize(trips.unpivot("source_file", list(columns), "column_name", "value")
                         .groupBy("source_file", "column_name", "value").agg(F.count("*").alias("n")), "value-counts")
    totals = values.groupBy("source_file", "column_name").agg(F.sum("n").alias("lines"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"))
    in_order = Window.orderBy(month_of_file(F.col("source_file")), "source_file")  # one row a file
    files = materialize(values.select("source_file").distinct().withColumn("previous_file", F.lag("source_file").over(in_order))
                        .where("previous_file is not null"), "files")
    own = values.join(files, "source_file").select("source_file", "column_name", "value", "n", F.lit(0).alias("n_before"))
    before = (values.withColumnRenamed("source_file", "previous_file").join(files, "previous_file")
              .select("source_file", "column_name", "value", F.lit(0).alias("n"), F.col("n").alias("n_before")))
    both = (own.union(before).where("value is not null").groupBy("source_file", "column_name", "value")
            .agg(F.sum("n").alias("n"), F.sum("n_before").alias("n_before")))
    upto = running_totals(both, ["n", "n_before"], "value", F.floor("value"), ["source_file", "column_name"])
    pairs = (files.join(totals, "source_file")
             .join(totals.select(F.col("source_file").alias("previous_file"), "column_name", F.col("lines").alias("lines_before"), F.col("filled").alias("filled_before")),
                   ["previous_file", "column_name"]))
    missing = lambda lines, filled: (F.col(lines) - F.col(filled)) / F.col(lines)
    gaps = (upto.join(pairs.where("filled > 0 and filled_before > 0"), ["source_file", "column_name"]).groupBy("source_file", "column_name")
            .agg(F.max(F.abs(F.col("n") / F.col("filled") - F.col("n_before") / F.col("filled_before"))).alias("value_shift")))
    return pairs.join(gaps, ["source_file", "column_name"], "left").select(
        "source_file", "previous_file", "column_name", (missing("lines", "filled") - missing("lines_before", "filled_before")).alias("null_change"), "value_shift")


def run_monthly_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_value_drift(tables.yellow_trips(spark, folder))


MONTHLY_VALUE_DRIFT_SQL = f"""
WITH y AS (SELECT source_file, {', '.join(typed_sql(c) for c in AMOUNTS)} FROM yellow_trips_raw),
f AS (SELECT source_file, LAG(source_file) OVER (ORDER BY regexp_extract(source_file, '[0-9]{{4}}-[0-9]{{2}}')) AS previous_file FROM (SELECT DISTINCT source_file FROM y)),
long AS ({' UNION ALL '.join(f"SELECT source_file, '{c}' AS column_name, {c} AS v FROM y" for c in AMOUNTS)}),
t AS (SELECT source_file, column_name, COUNT(*) AS lines, COUNT(v) AS filled FROM long GROUP BY 1, 2),
p AS (SELECT f.*, a.column_name, a.lines, a.filled, b.lines AS lines_before, b.filled AS filled_before
      FROM f JOIN t a USING (source_file) JOIN t b ON b.source_file = previous_file AND b.column_name = a.column_name),
s AS (SELECT p.source_file, p.column_name, v, 1.0::DOUBLE / filled AS share FROM long JOIN p USING (source_file, column_name)
      UNION ALL SELECT p.source_file, p.column_name, v, -1.0::DOUBLE / filled_before FROM long JOIN p ON long.source_file = previous_file AND long.column_name = p.column_name),
g AS (SELECT source_file, column_name, SUM(SUM(share)) OVER (PARTITION BY source_file, column_name ORDER BY v) AS gap FROM s WHERE v IS NOT NULL GROUP BY 1, 2, v),
m AS (SELECT source_file, column_name, MAX(ABS(gap)) AS value_shift FROM g GROUP BY 1, 2)
SELECT source_file, previous_file, column_name, (lines - filled) / lines::DOUBLE - (lines_before - filled_before) / lines_before::DOUBLE AS null_change,
       CASE WHEN filled > 0 AND filled_before > 0 THEN value_shift END AS value_shift
FROM p LEFT JOIN m USING (source_file, column_name)"""
