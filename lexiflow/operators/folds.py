"""Classes and fold assignment for cross-validation.

Stratified folds rank documents within their class by an MD5 of seed and
path.  A window over a whole class would put the class in one task, so the
rank is computed within ``(class, first three hex digits of the hash)`` and
bucket offsets (a table of at most classes x 4096 rows) are added by
broadcast join.  The hash prefix is order-preserving, so this equals the
class-wide rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from lexiflow.operators.ranking import row_number_by

_BUCKET_DIGITS = 3


def class_index(docs: DataFrame, by: list[str] | None = None, label: str = "label_name") -> DataFrame:
    """``by + (label, class_id, n_docs, n_classes)``; ids rank classes in code-point order."""
    by = list(by or [])
    classes = docs.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n_docs"))
    w = Window.partitionBy(*by).orderBy(label) if by else Window.orderBy(label)
    whole = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    return classes.select(
        *by,
        label,
        (F.row_number().over(w) - 1).cast("int").alias("class_id"),
        "n_docs",
        F.count(F.lit(1)).over(whole).cast("int").alias("n_classes"),
    )


def stratified_folds(
    docs: DataFrame, k: int = 3, seed: str = "0", label: str = "label_name", key: str = "path", by: list[str] | None = None, position: str | None = None
) -> DataFrame:
    """Add ``fold``: k disjoint folds keeping each class's share.

    Classes are taken in class id order; within a class documents are ordered
    by ``md5(seed + ':' + key)``, then ``key``; with ``r`` the 0-based position,
    ``fold = (documents in earlier classes + r) mod k``.  Per class and overall
    fold sizes then differ by at most one.  ``position`` names a column for that sum.
    """
    if not 2 <= k:
        raise ValueError(f"k must be at least 2, got {k}")
    by = list(by or [])
    hashed = docs.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))).withColumn(
        "_b", F.substring("_h", 1, _BUCKET_DIGITS)
    )
    in_bucket = Window.partitionBy(*by, label, "_b").orderBy("_h", key)
    hashed = hashed.withColumn("_r", F.row_number().over(in_bucket) - 1)
    buckets = hashed.groupBy(*by, label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy(label, "_b").rowsBetween(Window.unboundedPreceding, -1)
    if not by:
        before = Window.orderBy(label, "_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = hashed.join(F.broadcast(offsets), on=[*by, label, "_b"])
    place = F.col("_off") + F.col("_r")
    folded = joined.withColumns({"fold": F.pmod(place, F.lit(k)).cast("int")} | ({position: place} if position else {}))
    return folded.drop("_h", "_b", "_r", "_off")


def author_group(file_name: F.Column) -> F.Column:
    """The author group of a file: its name up to the first ``_`` (whole name if none)."""
    return F.substring_index(file_name, "_", 1)


def group_folds(
    docs: DataFrame, group: F.Column, k: int | None = 3, mode: str = "kfold", key: str = "path"
) -> DataFrame:
    """Add ``group`` and ``fold`` so that all documents of a group share one fold.

    Groups are ranked from 0 by size descending, then name in code-point
    order.  ``kfold``: ``fold = rank mod k``; ``leave_one_out``: ``fold = rank``.
    """
    if mode not in ("kfold", "leave_one_out"):
        raise ValueError(f"unknown group fold mode {mode!r}")
    if mode == "kfold" and (k is None or k < 2):
        raise ValueError("kfold needs k >= 2")
    grouped = docs.withColumn("group", group)
    sizes = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("_size"))
    ranked = row_number_by(sizes, [], [F.col("_size").desc(), F.col("group").asc()], "_rank")
    fold = F.pmod(F.col("_rank"), F.lit(k)) if mode == "kfold" else F.col("_rank")
    assignment = ranked.select("group", fold.cast("int").alias("fold"))
    return grouped.join(assignment, on="group")


def split_fold(folded: DataFrame, k: int, key: str = "path") -> DataFrame:
    """``(fold, key, role)`` for every outer fold i: 'test' where the fold is i, else 'dev'."""
    rows = folded.select(key, "fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("outer"))
    return rows.select(
        F.col("outer").cast("int").alias("fold"),
        key,
        F.when(F.col("fold") == F.col("outer"), F.lit("test")).otherwise(F.lit("dev")).alias("role"),
    )


def class_weights(docs: DataFrame, balanced: bool, label: str = "label_name", by: list[str] | None = None) -> DataFrame:
    """``by + (label, n_docs, weight)``: N / (K n_c) when balanced, else 1."""
    by = list(by or [])
    sizes = docs.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n_docs"))
    whole = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    total = F.sum("n_docs").over(whole)
    k = F.count(F.lit(1)).over(whole)
    weight = total / (k * F.col("n_docs")) if balanced else F.lit(1.0)
    return sizes.select(*by, label, "n_docs", weight.cast("double").alias("weight"))
