"""Session-level helpers: table loading, shared scratch folders, size-checked broadcast."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

# Resource tables (stop lists, stems, lexicons, models, class lists) are broadcast
# only when a row count proves them small; above this bound the join shuffles.
BROADCAST_MAX_ROWS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints under it, so they
    survive the loss of an executor.  The setting must be present.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; lexiflow needs a shared folder for its tables")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below :func:`checkpoint_root`."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(checkpoint_root(spark), "rdd-checkpoints"))


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"lexiflow-{label}-{uuid.uuid4().hex[:12]}")


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is within ``max_rows``.

    The count is one cheap job over a small resource table.  Larger inputs are
    returned unchanged, leaving Spark to plan a shuffle join (with AQE's skew
    handling) instead of shipping a table that grows with the data.
    """
    if is_small(df, max_rows):
        return F.broadcast(df)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint in the shared checkpoint folder.

    Used where one computed table feeds several branches whose results must
    agree (for example ranks built from a sampled range partitioning).
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
