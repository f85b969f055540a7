"""Exactly-once change logs written by streaming micro-batches.

Every micro-batch writes its rows inside ``foreachBatch`` to a fresh folder
``<root>/<table>/batch=<id>/attempt=<time>-<random>``; nothing is ever
overwritten or deleted.  Structured Streaming replays an uncommitted batch
with the same id and the same input files after a restart, so every committed
attempt of a batch holds the same rows; readers take, per batch, the last
committed attempt (``_SUCCESS`` present) and reduce the log to the latest row
per key.  Nothing is lost or counted twice.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiflow.sources.corpus import latest_per_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_attempts(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Per batch id, the folder of its last committed attempt."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return {}
    path_cls = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    out: dict[int, str] = {}
    for batch in fs.listStatus(root):
        name = batch.getPath().getName()
        if not (name.startswith("batch=") and name[6:].isdigit()):
            continue
        attempts = sorted(
            a.getPath().getName() for a in fs.listStatus(batch.getPath())
            if a.getPath().getName().startswith("attempt=") and fs.exists(path_cls(a.getPath(), "_SUCCESS"))
        )
        if attempts:
            out[int(name[6:])] = os.path.join(table_dir, name, attempts[-1])
    return out


class ChangeLog:
    """One change-log table below a root folder."""

    def __init__(self, spark: SparkSession, root: str, table: str):
        self.spark = spark
        self.dir = os.path.join(root, table)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of one micro-batch attempt to a new folder."""
        attempt = f"attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        rows.write.mode("errorifexists").parquet(os.path.join(self.dir, f"batch={batch_id}", attempt))

    def read(self, before: int | None = None) -> DataFrame | None:
        """Committed rows (of batches before ``before``), one attempt per batch, with ``batch``; None when empty."""
        chosen = {b: p for b, p in committed_attempts(self.spark, self.dir).items() if before is None or b < before}
        if not chosen:
            return None
        rows = self.spark.read.option("basePath", self.dir).parquet(*chosen.values())
        return rows.drop("attempt")

    def latest(self) -> DataFrame | None:
        """Latest row per path (latest ``arrived_at``, then largest ``file_id``)."""
        rows = self.read()
        return None if rows is None else latest_per_path(rows).drop("batch")
