"""A document table keyed by path, kept as committed Parquet versions.

Paths are dealt by hash into a fixed number of buckets.  A merge reads the
current rows of the buckets that its deliveries fall into, keeps the latest
delivery per path (latest ``arrived_at``, then largest ``file_id``) and writes
these buckets as the next version, in a new folder that no other write uses.
The table is the newest version of every bucket, so a merge costs what its
buckets hold, not what the table holds.  Spark's job commit writes ``_SUCCESS``
last, so a version without it is an interrupted write and is ignored; nothing
is overwritten or deleted.  Rerunning a merge over the same or a later input
gives the table one run over all input would give.  Undecodable current
deliveries stay in the state (so an older valid copy cannot come back) but are
exposed only through :meth:`DocumentStore.quarantine`.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lexiflow.session import new_scratch_dir
from lexiflow.sources.corpus import CORPUS_FILE_SCHEMA, DOCUMENT_COLUMNS, current_state, latest_per_path

STATE_COLUMNS = [*DOCUMENT_COLUMNS, "valid"]
# Fixed for the life of a store: a path must always fall into the same bucket.
BUCKETS = 64


def path_bucket(path: Column) -> Column:
    """The bucket of a path."""
    return F.pmod(F.xxhash64(path), F.lit(BUCKETS)).cast("int")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed version folders below ``root`` (``_SUCCESS`` present), by version number."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return {}
    path_cls = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    versions: dict[int, str] = {}
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        number = name[2:].split("-", 1)[0]
        if name.startswith("v=") and number.isdigit() and fs.exists(path_cls(status.getPath(), "_SUCCESS")):
            version = int(number)
            if version not in versions or name > os.path.basename(versions[version]):
                versions[version] = os.path.join(root, name)
    return versions


class DocumentStore:
    """Current documents keyed by path, merged from corpus deliveries."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def open_or_new(cls, spark: SparkSession, root: str | None, label: str) -> "DocumentStore":
        return cls(spark, root or new_scratch_dir(spark, label))

    def _new_version_dir(self, version: int) -> str:
        return os.path.join(self.root, f"v={version:09d}-{uuid.uuid4().hex[:8]}")

    def latest_version(self) -> int | None:
        versions = committed_versions(self.spark, self.root)
        return max(versions) if versions else None

    def bucket_folders(self) -> dict[int, str]:
        """Folder with the newest committed rows of each bucket."""
        folders: dict[int, str] = {}
        for _, version in sorted(committed_versions(self.spark, self.root).items()):
            fs, path = _fs(self.spark, version)
            names = [status.getPath().getName() for status in fs.listStatus(path)]
            folders |= {int(name.removeprefix("bucket=")): os.path.join(version, name) for name in names if name.startswith("bucket=")}
        return folders

    def state(self, buckets: set[int] | None = None) -> DataFrame:
        """Current rows (documents and quarantined paths) of the given buckets, by default of all."""
        nothing = current_state(self.spark.createDataFrame([], CORPUS_FILE_SCHEMA)).select(*STATE_COLUMNS)
        folders = [folder for bucket, folder in self.bucket_folders().items() if buckets is None or bucket in buckets]
        return self.spark.read.schema(nothing.schema).parquet(*folders) if folders else nothing

    def merge(self, files: DataFrame) -> int:
        """Merge raw deliveries into the table; returns the new version number."""
        touched = {row.bucket for row in files.select(path_bucket(F.col("path")).alias("bucket")).distinct().collect()}
        incoming = current_state(files).select(*STATE_COLUMNS)
        known = touched & self.bucket_folders().keys()
        merged = latest_per_path(self.state(known).unionByName(incoming)) if known else incoming
        version = (self.latest_version() or 0) + 1
        folder = self._new_version_dir(version)
        dealt = merged.withColumn("bucket", path_bucket(F.col("path"))).hint("rebalance", F.col("bucket"))
        dealt.write.mode("errorifexists").partitionBy("bucket").parquet(folder)
        # The undecodable current deliveries of the buckets written, as a table of their own.
        quarantine_dir = os.path.join(self.root, "quarantine", os.path.basename(folder))
        self._undecodable(self.state(touched)).write.mode("errorifexists").parquet(quarantine_dir)
        return version

    def _committed(self) -> DataFrame:
        if self.latest_version() is None:
            raise RuntimeError(f"document store {self.root} holds no committed version")
        return self.state()

    @staticmethod
    def _undecodable(state: DataFrame) -> DataFrame:
        return state.filter(~F.col("valid")).select("path", "file_id", "corpus", "arrived_at")

    def documents(self) -> DataFrame:
        """Current decodable documents; an error if nothing was merged yet."""
        return self._committed().filter("valid").select(*DOCUMENT_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Paths whose current delivery is not valid UTF-8, with its file id."""
        return self._undecodable(self._committed())
