"""Totals, neighbours and medians along an order, without one task that sees a whole group.

Rows are first reduced to one for each distinct value of the order. A group is then cut into
ranges of that order; each range is worked on by itself, and what it takes over from the
ranges before or after it comes from one summary row for each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, totals: Sequence[str], order: str, cut: Column, within: Sequence[str] = ()) -> DataFrame:
    """``rows`` with each column of ``totals`` replaced by its sum up to and including the row's ``order``.

    ``order`` is distinct within a group of ``within``; ``cut`` names the range of a row and
    rises with ``order``. Grouping columns must not be null.
    """
    cut_rows = rows.withColumn("_cut", cut)
    sums = cut_rows.groupBy(*within, "_cut").agg(*[F.sum(t).alias(f"_sum_{t}") for t in totals])
    earlier = Window.partitionBy(*within).orderBy("_cut").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*within, "_cut", *[F.coalesce(F.sum(f"_sum_{t}").over(earlier), F.lit(0)).alias(f"_before_{t}") for t in totals])
    upto = Window.partitionBy(*within, "_cut").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = cut_rows.join(before, [*within, "_cut"])
    return joined.select(*[(F.sum(c).over(upto) + F.col(f"_before_{c}")).alias(c) if c in totals else F.col(c) for c in rows.columns])


def next_value(rows: DataFrame, value: str, name: str, order: str, cut: Column, within: Sequence[str] = ()) -> DataFrame:
    """``rows`` with the smallest non-null ``value`` of all rows later in ``order``, for values that rise with it.

    Rows are gone through from the last to the first: the smallest value so far is then kept
    from row to row, where a window over all rows that follow would look at them anew each time.
    """
    cut_rows = rows.withColumn("_cut", cut)
    firsts = cut_rows.groupBy(*within, "_cut").agg(F.min(value).alias("_first"))
    later = lambda by, last_first: Window.partitionBy(*by).orderBy(F.desc(last_first)).rowsBetween(Window.unboundedPreceding, -1)
    after = firsts.select(*within, "_cut", F.min("_first").over(later(within, "_cut")).alias("_after"))
    return (cut_rows.join(after, [*within, "_cut"])
            .withColumn(name, F.coalesce(F.min(value).over(later([*within, "_cut"], order)), F.col("_after")))
            .select(*rows.columns, name))


def gap_runs(rows: DataFrame, size: str, order: str, gap: float, cut: Column, within: Sequence[str] = ()) -> DataFrame:
    """Runs of rows that follow each other by at most ``gap`` in the numeric ``order``: ``first``, ``last`` and the summed ``size``.

    Runs are first found within each range ``cut`` of a group, then joined where one reaches
    into the next, so one task sees all rows of a range but only one row a run of a group.
    """
    def joined(parts: DataFrame, by: Sequence[str]) -> DataFrame:
        upto = Window.partitionBy(*by).orderBy("first")
        starts = F.coalesce((F.col("first") - F.lag("last").over(upto) > gap).cast("int"), F.lit(0))
        numbered = parts.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(upto.rowsBetween(Window.unboundedPreceding, 0)))
        return numbered.groupBy(*by, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum(size).alias(size))

    single = rows.select(*within, cut.alias("_cut"), F.col(order).alias("first"), F.col(order).alias("last"), size)
    return joined(joined(single, [*within, "_cut"]).drop("_run"), within).drop("_run")


def lower_median(rows: DataFrame, value: str, name: str, by: Sequence[str], times: Column | None = None) -> DataFrame:
    """The exact median of ``value`` in each group, the lower middle one of an even number; NULL values do not count.

    ``times`` says how often a row counts. Rows are counted for each distinct value before
    they are put in order.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.sum(times if times is not None else F.lit(1)).alias("_n"))
    group = Window.partitionBy(*by)
    ranked = counts.select(*by, value, F.sum("_n").over(group.orderBy(value)).alias("_upto"), F.sum("_n").over(group).alias("_all"))
    return ranked.where(2 * F.col("_upto") >= F.col("_all")).groupBy(*by).agg(F.min(value).alias(name))
