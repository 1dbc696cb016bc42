"""Relational building blocks that carry the trip queries' semantics.

* time filters built from text bounds, so no Python ``datetime`` (and no session
  time zone) ever enters a comparison;
* lookup joins whose small side is broadcast only after its size was checked;
* money sums that are exact to the cent whatever the order of addition;
* top-k with PostgreSQL's NULL placement (first when descending).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000

# Tasks that get the rows of one reading task when rows are dealt by their keys.
SHARES = 8


def ts_literal(text: str) -> Column:
    """A zoneless timestamp literal from ``YYYY-MM-DD[ HH:MM:SS]`` text."""
    return F.lit(text).cast("timestamp_ntz")


def date_literal(text: str) -> Column:
    return F.lit(text).cast("date")


def in_time_range(ts: Column | str, start: str, end: str) -> Column:
    """Half-open range ``start <= ts < end`` on a zoneless timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= ts_literal(start)) & (c < ts_literal(end))


def on_date(ts: Column | str, day: str) -> Column:
    """Rows of one calendar day, as a timestamp range that is pushed to the scan.

    (Parquet statistics on zoneless timestamps are not used to skip row groups;
    tables that need day lookups to skip data also store a DATE column.)
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    lo = ts_literal(day)
    return (c >= lo) & (c < F.date_add(date_literal(day), 1).cast("timestamp_ntz"))


def in_date_range(ts: Column | str, start: str, end: str) -> Column:
    """Half-open range on the calendar date of ``ts``: ``start <= DATE(ts) < end``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= ts_literal(start)) & (c < date_literal(end).cast("timestamp_ntz"))


def money_sum(col: Column | str) -> Column:
    """Sum of a dollar amount as it stands, sub-cent and infinite values included; only NULL is skipped."""
    return F.sum(col)


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to ``SHARES`` tasks for each one that reads it, so a task's share does not grow with the input.

    Meant for grouping rows that are nearly all distinct: combining them where they are read
    would only fill memory.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, SHARES * df.rdd.getNumPartitions())
    return df.repartition(tasks, *keys)


def checked_broadcast(small: DataFrame, limit_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``small`` for broadcast when it has at most ``limit_rows`` rows.

    Above the limit the frame is returned unmarked and the planner joins it by
    shuffling both sides, so a lookup that unexpectedly grows never exhausts
    executor memory.
    """
    n = small.limit(limit_rows + 1).count()
    return F.broadcast(small) if n <= limit_rows else small


def top_k(df: DataFrame, measure: str, k: int, keys: Sequence[str] = ()) -> DataFrame:
    """Largest ``k`` rows by ``measure`` with NULLs first; ties broken by keys ascending.

    ``orderBy`` next to ``limit`` plans as a TakeOrderedAndProject: each task keeps
    its own k best rows and only those meet, so no full sort happens.
    """
    order = [F.desc_nulls_first(measure)] + [F.asc_nulls_last(k_) for k_ in keys]
    return df.orderBy(*order).limit(k)


def first_k(df: DataFrame, key: str, k: int) -> DataFrame:
    """Smallest ``k`` rows by ``key`` with NULLs last."""
    return df.orderBy(F.asc_nulls_last(key)).limit(k)


def role_columns(zones: DataFrame, role: str, columns: Sequence[str] = ("Zone",)) -> DataFrame:
    """The lookup with its key and attributes renamed for one role (pickup or drop-off)."""
    return zones.select(
        F.col("LocationID").alias(f"{role}_LocationID"),
        *[F.col(c).alias(f"{role}_{c}") for c in columns],
    )
