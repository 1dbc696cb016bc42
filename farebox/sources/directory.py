"""List the entries directly inside folders, with each file's text.

Spark's file sources skip names starting with ``_`` or ``.``, empty files and
sub-folders, but a folder listing must show them. So the listing runs as Spark
tasks instead: the folders are distributed, each task lists its folders one
level deep through Arrow's file-system layer (local disks, HDFS, S3 or GCS
alike), and the entries are distributed anew to be read. Sub-folders are entries with NULL content
and are not descended into.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.storage import filesystem as storage_filesystem

OUTPUT = "folder string, name string, content string"
#: File bytes that a task holds before it hands them on; a larger file is handed on by itself.
HELD_BYTES = 8 << 20


def _entries(batches: Iterator[pd.DataFrame], root: str, skip: str) -> Iterator[pd.DataFrame]:
    """The entries of each folder, without their content."""
    from pyarrow import fs

    filesystem, base = storage_filesystem(root)
    for batch in batches:
        for folder in batch["folder"]:
            found = filesystem.get_file_info(fs.FileSelector(f"{base.rstrip('/')}/{folder}", recursive=False))
            out = [(folder, i.base_name, None if i.type == fs.FileType.Directory else i.path) for i in found if i.base_name != skip]
            yield pd.DataFrame(out, columns=["folder", "name", "path"])


def _contents(batches: Iterator[pd.DataFrame], root: str) -> Iterator[pd.DataFrame]:
    """Entries with their files' text, a few files at a time."""
    filesystem, _ = storage_filesystem(root)
    for batch in batches:
        out, held = [], 0
        for folder, name, path in batch.itertuples(index=False):
            content = None
            if path is not None:
                with filesystem.open_input_stream(path) as fh:
                    data = fh.read()
                content, held = data.decode("utf-8", errors="replace"), held + len(data)
            out.append((folder, name, content))
            if held >= HELD_BYTES:
                yield pd.DataFrame(out, columns=["folder", "name", "content"])
                out, held = [], 0
        yield pd.DataFrame(out, columns=["folder", "name", "content"])


def _subfolders(batches: Iterator[pd.DataFrame], root: str) -> Iterator[pd.DataFrame]:
    from pyarrow import fs

    filesystem, base = storage_filesystem(root)
    for batch in batches:
        out = []
        for parent in batch["parent"]:
            selector = fs.FileSelector(f"{base.rstrip('/')}/{parent}", recursive=False, allow_not_found=True)
            out += [f"{parent}/{i.base_name}" for i in filesystem.get_file_info(selector)
                    if i.type == fs.FileType.Directory]
        yield pd.DataFrame({"folder": out})


def scan_folders(spark: SparkSession, root: str, folders: DataFrame, skip: str = "script.py") -> DataFrame:
    """Entries directly inside each folder (relative to ``root``) with their UTF-8 text.

    ``folders`` has one column ``folder``; an entry named ``skip`` (the scanning
    script) is left out. Folders are spread over tasks before listing, and their
    entries again before reading, so one crowded folder is read by many tasks.
    """
    tasks = max(1, spark.sparkContext.defaultParallelism)
    entries = folders.repartition(tasks, "folder").mapInPandas(lambda it: _entries(it, root, skip), "folder string, name string, path string")
    return entries.repartition(tasks).mapInPandas(lambda it: _contents(it, root), OUTPUT)


def folders_under(spark: SparkSession, root: str, parent: str, prefix: str = "") -> DataFrame:
    """Sub-folders of ``root/parent`` whose name starts with ``prefix``, relative to ``root``."""
    parents = spark.createDataFrame([(parent,)], "parent string")
    found = parents.mapInPandas(lambda it: _subfolders(it, root), "folder string")
    return found.where(F.col("folder").startswith(f"{parent}/{prefix}"))


def directory_text_scan(spark: SparkSession, root: str, parent: str = "test", prefix: str = "batch_",
                        skip: str = "script.py") -> DataFrame:
    """Scan each ``parent/prefix*`` folder under ``root``: folder, entry name, text content."""
    return scan_folders(spark, root, folders_under(spark, root, parent, prefix), skip)
