"""Session-level helpers: the shared work folder and scoped SQL settings.

Jobs that must write intermediate tables (loads that are then queried, staged
stream inputs, lineage cuts) write under the folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent (a laptop, a test) is
a fresh local folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a local one only if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if not root and current:
        return current.rstrip("/")
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="farebox-")
    if not current:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/farebox/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()`` and survives lost executors, and the
    re-read frame carries size statistics of the written files. (A checkpointed
    frame keeps the estimates of the plan it came from; in an iterative job
    those compound round after round until the planner cannot handle them.)
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextlib.contextmanager
def sql_settings(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Set SQL options for the duration of a block and restore the previous values.

    Keys use ``__`` for dots, e.g. ``spark__sql__ansi__doubleQuotedIdentifiers="true"``.
    """
    keys = {k.replace("__", "."): v for k, v in settings.items()}
    previous = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
