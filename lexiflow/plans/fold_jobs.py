"""Cross-validation folds and class weights of a labelled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiflow.operators import folds as FO
from lexiflow.plans.corpus_jobs import labelled


def stratified_folds(spark: SparkSession, data_dir: str, corpus: str = "reviews", k: int = 3, seed: str = "0") -> DataFrame:
    """Each labelled document's fold among k stratified folds."""
    docs = labelled(spark, data_dir, corpus).select("path", "label_name")
    return FO.stratified_folds(docs, k=k, seed=seed).select("path", "label_name", "fold")


def group_folds(
    spark: SparkSession, data_dir: str, corpus: str = "reviews", mode: str = "kfold", k: int = 3
) -> DataFrame:
    """Folds that keep all files of one author group together."""
    docs = labelled(spark, data_dir, corpus, with_class=False).select("path", "file_name")
    return FO.group_folds(docs, FO.author_group(F.col("file_name")), k, mode).select("path", "group", "fold")


def copy_aware_folds(spark: SparkSession, data_dir: str, corpus: str = "reviews", k: int = 3) -> DataFrame:
    """Folds that keep byte-identical texts together (group = MD5 of the text)."""
    docs = labelled(spark, data_dir, corpus, with_class=False).select("path", "text")
    group = F.md5(F.encode(F.col("text"), "UTF-8"))
    return FO.group_folds(docs, group, k, "kfold").select("path", "group", "fold")


def split_fold(spark: SparkSession, data_dir: str, corpus: str = "reviews", k: int = 3, seed: str = "0") -> DataFrame:
    """Development and test role of every document in every outer fold."""
    return FO.split_fold(stratified_folds(spark, data_dir, corpus, k, seed), k)


def class_weights(spark: SparkSession, data_dir: str, corpus: str = "reviews", class_weight: str | None = "balanced") -> DataFrame:
    """Per-class training weight: balanced inverse frequency, or 1."""
    if class_weight not in (None, "balanced"):
        raise ValueError(f"class_weight must be 'balanced' or None, got {class_weight!r}")
    docs = labelled(spark, data_dir, corpus).select("path", "label_name")
    return FO.class_weights(docs, class_weight == "balanced").select("label_name", "n_docs", "weight")


# --- reference SQL (reviews corpus, k = 3, seed '0') ---------------------------------

_REVIEWS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at DESC, file_id DESC) AS rn FROM corpus_files
)
SELECT path, folder AS label_name, file_name, try(decode(content)) AS raw
FROM ranked WHERE rn = 1 AND root = 'labelled' AND corpus = 'reviews' AND folder IS NOT NULL
  AND try(decode(content)) IS NOT NULL
"""

STRATIFIED_FOLDS_SQL = f"""
WITH docs AS ({_REVIEWS_SQL}),
ordered AS (
  SELECT path, label_name,
         row_number() OVER (PARTITION BY label_name ORDER BY md5('0:' || path), path) - 1 AS r
  FROM docs
),
offsets AS (
  SELECT label_name, coalesce(sum(n) OVER (ORDER BY label_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM (SELECT label_name, count(*) AS n FROM docs GROUP BY label_name)
)
SELECT path, label_name, CAST((off + r) % 3 AS INTEGER) AS fold FROM ordered JOIN offsets USING (label_name)
"""

GROUP_FOLDS_SQL = f"""
WITH docs AS (SELECT path, split_part(file_name, '_', 1) AS "group" FROM ({_REVIEWS_SQL})),
ranked AS (
  SELECT "group", row_number() OVER (ORDER BY count(*) DESC, "group") - 1 AS rk FROM docs GROUP BY "group"
)
SELECT path, "group", CAST(rk % 3 AS INTEGER) AS fold FROM docs JOIN ranked USING ("group")
"""

CLASS_WEIGHTS_SQL = f"""
WITH sizes AS (SELECT label_name, count(*) AS n_docs FROM ({_REVIEWS_SQL}) GROUP BY label_name)
SELECT label_name, n_docs, sum(n_docs) OVER () / (count(*) OVER () * n_docs) AS weight FROM sizes
"""
