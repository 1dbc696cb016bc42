"""Exact zero-based line ordinals for file scans, without a global sort.

A stored table keeps each line's position in its file (column ``index``). A
global ``row_number()`` would pull every row into one task, and
``monotonically_increasing_id`` leaves gaps between partitions. Instead:

1. Tag each scanned row with its file, the byte offset where its input split
   starts, and ``monotonically_increasing_id`` (which, inside one partition,
   counts rows in scan order).
2. Aggregate one small row per split: its row count and first id. The rows of
   a split are contiguous within its partition, so a row's position inside the
   split is ``id - first id``.
3. A running sum of split counts per file, ordered by split offset, gives each
   split's first line number. The split table (one row per input split, far
   smaller than the data) is joined back, broadcast when its size allows.

When numbering is per group *within* files (e.g. the lines of one monthly
source interleaved in a table), the same counts are kept per (split, group).
If every such run is contiguous the offsets stay exact; otherwise a window
ordered by the scan id numbers the rows inside each (split, group) run, which
is bounded by a split's size and so never skewed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.relational import BROADCAST_ROW_LIMIT
from farebox.session import checkpoint_root

_FILE, _BLOCK, _SEQ = "_ord_file", "_ord_block", "_ord_seq"


def with_ordinal(df: DataFrame, name: str = "index", by: Sequence[str] = (),
                 whole: Callable[[Column], Column] | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in scan order.

    Without ``by`` rows are numbered per input file; with ``by`` they are numbered
    per value of those columns across the files in path order. ``whole`` turns the
    path of a scanned file into that of the file it is a part of; parts are numbered
    on in path order. ``df`` must be a
    plain file scan (optionally with projections), so that file metadata is
    available and the scan order is the file order.
    """
    keys = list(by)
    n_partitions = df.rdd.getNumPartitions()
    n_files = len(df.inputFiles())
    if not keys and n_partitions == 1 and n_files == 1:
        # One file read as one split (a gzip month, a small file): the scan order
        # is the file order and the partition's row counter is the line number.
        return df.select(F.monotonically_increasing_id().alias(name), *df.columns)
    base = df.select(
        "*",
        F.col("_metadata.file_path").alias(_FILE),
        F.col("_metadata.file_block_start").alias(_BLOCK),
        F.monotonically_increasing_id().alias(_SEQ),
    )
    group = [_FILE, _BLOCK, *keys]
    runs = base.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_ord_n"),
        F.min(_SEQ).alias("_ord_first"),
        F.max(_SEQ).alias("_ord_last"),
    )
    numbering = keys if keys else [whole(F.col(_FILE)) if whole else F.col(_FILE)]
    before = (Window.partitionBy(*numbering).orderBy(_FILE, _BLOCK)
              .rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("_ord_offset", F.coalesce(F.sum("_ord_n").over(before), F.lit(0)))

    contiguous = True
    if keys:
        # The run table is small (one row per split and group); materialise it once
        # in the checkpoint folder so the contiguity check and the join share it.
        checkpoint_root(df.sparkSession)
        runs = runs.checkpoint()
        gaps = runs.where(F.col("_ord_last") - F.col("_ord_first") + 1 != F.col("_ord_n")).limit(1).count()
        contiguous = gaps == 0

    # One row per split and group: splits are known beforehand, groups have to be counted.
    n_runs = runs.count() if keys else n_partitions + n_files
    small = runs.select(*[F.col(c).alias(f"_r{i}") for i, c in enumerate(group)],
                        "_ord_offset", "_ord_first")
    if n_runs <= BROADCAST_ROW_LIMIT:
        small = F.broadcast(small)
    # NULL-safe on the grouping keys: a line whose group value is NULL is numbered too.
    cond = [base[c].eqNullSafe(small[f"_r{i}"]) for i, c in enumerate(group)]
    joined = base.join(small, cond, "inner")
    if contiguous:
        local = F.col(_SEQ) - F.col("_ord_first")
    else:
        local = F.row_number().over(Window.partitionBy(*group).orderBy(_SEQ)) - 1
    out = joined.withColumn(name, (F.col("_ord_offset") + local).cast("bigint"))
    return out.select(name, *df.columns)
