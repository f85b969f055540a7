"""Cleaning of a text corpus for language-model training, as a chain of stages.

Each stage takes the session, the documents that its predecessor kept and the
folder of the tables, and returns a DataFrame.  :func:`run` writes every stage's
result to the shared folder, so a later stage never repeats an earlier one.

All stages treat odd rows alike unless they say otherwise: null and empty texts
are clean documents without passages, texts are read whole however long they
are, columns other than ``doc_id`` and ``text`` pass through under any name, rows
that share a ``doc_id`` are kept or dropped together, rows without one are never
dropped, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiflow.llm.common import stored
from lexiflow.llm.contamination import benchmark_matches
from lexiflow.llm.line_runs import remove_repeated_passages
from lexiflow.llm.pieces import encode_documents, model_path
from lexiflow.llm.simhash import near_duplicates
from lexiflow.llm.toxicity import fit_toxicity, held_out
from lexiflow.session import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below one half.

    A score of exactly one half is toxic.  Without labels of both kinds, all documents get the one label there is.
    """
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    toxic = fit_toxicity(docs, labels).score(docs.select("doc_id", "text")).where("score >= 0.5")
    return _without(docs, stored(toxic.select("doc_id"), "toxic"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the later copies of passages of 50 or more words.

    The first copy is that of the smallest ``doc_id``.  A document that is a copy
    as a whole stays, with an empty text; ``n_chars`` is brought up to date.
    """
    kept = docs.withColumnRenamed("removed_lines", "_removed_lines")
    cut = remove_repeated_passages(kept).drop("removed_lines").withColumnRenamed("_removed_lines", "removed_lines")
    return cut.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Texts without words are copies of each other, so one of them stays.
    """
    groups = near_duplicates(docs, shingle_words=3, max_bits=3)
    return _without(docs, stored(groups.where("doc_id <> component_id").select("doc_id"), "near-duplicates"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage, not even with up to a tenth of its characters edited."""
    found = benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    return _without(docs, stored(found.select("doc_id"), "contaminated"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of the documents that are left, one row each; null and empty texts have none."""
    return encode_documents(docs, model_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table after all stages: piece ids of every document that is kept."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
