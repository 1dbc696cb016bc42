"""Gapless numbers for rows in a given order, without one task that sees them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import materialize


def number_rows(rows: DataFrame, name: str, order: Sequence[Column], within: Sequence[str] = ()) -> DataFrame:
    """``rows`` with a further column ``name``: 0, 1, 2... by ascending ``order``, anew in each group of the columns ``within``.

    Tasks sort ranges of the order. Rows that are equal in it follow each other as they were
    read, so neither a large group nor a value shared by many rows gathers in one task. What
    a task adds to its own positions comes from the counts of the ranges before it: one row
    for each task and group, few enough to go to every task. Nulls come first in the order;
    group values must not be null.
    """
    groups = [f"group{i}" for i in range(len(within))]
    by = [*groups, *(f"order{i}" for i in range(len(order))), "read"]
    placed = materialize(
        rows.select(F.struct("*").alias("row"), *[F.col(w).alias(g) for w, g in zip(within, groups)],
                    *[o.alias(f"order{i}") for i, o in enumerate(order)], F.monotonically_increasing_id().alias("read"))
        .repartitionByRange(*by).sortWithinPartitions(*by)
        .select("row", *groups, F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")), "ordered")
    ranges = placed.groupBy("range", *groups).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    earlier = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.select("range", *groups, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(F.broadcast(before), ["range", *groups]).select("row.*", (F.col("at") + F.col("shift")).alias(name))
