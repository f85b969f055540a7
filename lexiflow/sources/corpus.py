"""Delivered corpus files: decoding, the current version of each path, quarantine.

A corpus arrives as rows of ``corpus_files`` (one per file delivery, raw bytes
in ``content``).  A path may be delivered several times; the current version of
a path is its delivery with the latest ``arrived_at``, then the largest
``file_id``.  Text is the content decoded as strict UTF-8 with one leading
byte-order mark removed; a current delivery that is not valid UTF-8 is
quarantined instead of becoming a document.

The choice of the current version is a top-1-per-path window.  Spark plans it
with a partial group limit before the shuffle, so re-deliveries collapse
map-side and the output stays hash-partitioned by ``path`` for every per
document step that follows (term counts, per document aggregates).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

# Declared schema of a corpus delivery (streaming sources need it up front).
CORPUS_FILE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("path", StringType()),
        StructField("root", StringType()),
        StructField("corpus", StringType()),
        StructField("lang", StringType()),
        StructField("folder", StringType()),
        StructField("file_name", StringType()),
        StructField("content", BinaryType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampType()),
        StructField("arrived_at", TimestampType()),
    ]
)

DOCUMENT_COLUMNS = [
    "path",
    "file_id",
    "root",
    "corpus",
    "lang",
    "folder",
    "file_name",
    "label_name",
    "text",
    "modified_at",
    "arrived_at",
]

BOM = "\ufeff"  # byte-order mark, U+FEFF


def is_utf8(content: F.Column) -> F.Column:
    """Whether ``content`` is valid UTF-8; false for null."""
    return F.coalesce(F.is_valid_utf8(content.cast("string")), F.lit(False))


def decoded(content: F.Column) -> F.Column:
    """Text of valid UTF-8 ``content``, without a leading byte-order mark."""
    return F.regexp_replace(content.cast("string"), "^" + BOM, "")


def latest_per_path(df: DataFrame) -> DataFrame:
    """Keep, for each path, the row with the latest ``arrived_at``, then largest ``file_id``."""
    w = Window.partitionBy("path").orderBy(F.col("arrived_at").desc(), F.col("file_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_state(files: DataFrame) -> DataFrame:
    """Current delivery of every path, valid or not, with decoded text.

    Validity is settled before the choice of the current delivery, so jobs that
    need no text do not carry the content through the shuffle.
    """
    checked = files.select(*CORPUS_FILE_SCHEMA.fieldNames(), is_utf8(F.col("content")).alias("valid"))
    return latest_per_path(checked).select(
        *[name for name in CORPUS_FILE_SCHEMA.fieldNames() if name != "content"],
        F.when(F.col("valid"), decoded(F.col("content"))).alias("text"),
        "valid",
        F.when(F.col("root") == "labelled", F.col("folder")).alias("label_name"),
    )


def _of_corpus(files: DataFrame, root: str, corpus: str | None) -> DataFrame:
    """Deliveries of one root and corpus.

    A path starts with its root and corpus, so a path's deliveries all pass or
    all fail, and the condition can be checked in the scan.
    """
    chosen = files.filter(F.col("root") == root)
    return chosen if corpus is None else chosen.filter(F.col("corpus") == corpus)


def current_documents(files: DataFrame) -> DataFrame:
    """The current, decodable document of every path (``corpus_ingest_upsert`` rows)."""
    return current_state(files).filter("valid").select(*DOCUMENT_COLUMNS)


def quarantined_current(files: DataFrame) -> DataFrame:
    """Current deliveries that are not valid UTF-8: path and file id."""
    return current_state(files).filter(~F.col("valid")).select("path", "file_id", "corpus", "arrived_at")


def read_labelled_corpus(files: DataFrame, corpus: str | None = None) -> DataFrame:
    """One row per current labelled document; the class is the folder as written."""
    return current_documents(_of_corpus(files, "labelled", corpus))


def read_documents(files: DataFrame, corpus: str | None = None) -> DataFrame:
    """One row per current incoming (unlabelled) document, flat or in a subfolder."""
    return current_documents(_of_corpus(files, "incoming", corpus))


def quarantine_report(files: DataFrame) -> DataFrame:
    """Every delivered file that is unusable or suspicious, one row per reason.

    Reasons: ``invalid_utf8``, ``empty``, ``hidden_name`` (name starts with ``_``
    or ``.``), ``redelivered`` (the file id occurs in several rows) and
    ``superseded`` (a later delivery of the same path exists).  Files with no
    reason give no row.
    """
    by_path = Window.partitionBy("path").orderBy(F.col("arrived_at").desc(), F.col("file_id").desc())
    # Copies of one delivery share its file id; count them map-side, so a file
    # re-delivered very often collapses before the shuffle.
    deliveries = (
        files.select(
            "file_id",
            "path",
            "arrived_at",
            "file_name",
            "size_bytes",
            (~F.is_valid_utf8(F.col("content").cast("string"))).alias("invalid"),
        )
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            *[F.any_value(c).alias(c) for c in ("path", "arrived_at", "file_name", "size_bytes", "invalid")],
        )
    )
    flagged = deliveries.select(
        "file_id",
        "path",
        F.array_compact(
            F.array(
                F.when(F.col("invalid"), F.lit("invalid_utf8")),
                F.when(F.col("size_bytes") == 0, F.lit("empty")),
                F.when(F.col("file_name").rlike(r"^[_.]"), F.lit("hidden_name")),
                F.when(F.col("copies") > 1, F.lit("redelivered")),
                F.when(F.row_number().over(by_path) > 1, F.lit("superseded")),
            )
        ).alias("reasons"),
    )
    return flagged.select("file_id", "path", F.explode("reasons").alias("reason"))
