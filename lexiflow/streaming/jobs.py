"""Streaming jobs over corpus deliveries: ingest, labelling, readability, document frequency.

Deliveries are read as a file stream with a declared schema, in landing order
and up to a number of bytes per trigger, and processed with ``foreachBatch``.  Each job keeps its progress in a checkpoint folder and its
results in change logs (:mod:`lexiflow.streaming.changelog`); after all input
the reduced change log equals the batch job's output on the whole table.
Late and out-of-order deliveries need no watermark: the current version of a
path is decided by ``(arrived_at, file_id)``, not by processing order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lexiflow.functions.text import clean_tokens
from lexiflow.operators.analysis import LanguageResources
from lexiflow.operators.profile import readability
from lexiflow.operators.scoring import SavedModel, score_documents
from lexiflow.sources.corpus import CORPUS_FILE_SCHEMA, DOCUMENT_COLUMNS, current_state, decoded, is_utf8
from lexiflow.streaming.changelog import ChangeLog


#: Size of the landed files that a micro-batch takes; each batch has fixed costs, so many small files share one.
BYTES_PER_TRIGGER = 1 << 30


def delivery_stream(spark: SparkSession, source_dir: str, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Corpus deliveries landing in ``source_dir`` (Parquet files of ``corpus_files`` rows); at least one file per trigger."""
    return (
        spark.readStream.schema(CORPUS_FILE_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(source_dir)
    )


def _run(stream: DataFrame, handler, checkpoint_dir: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint_dir``."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- ingest --------------------------------------------------------------------


def run_corpus_ingest(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """Upsert landed deliveries into the document change log under ``out_dir``."""
    log = ChangeLog(spark, out_dir, "documents")

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(current_state(batch).select(*DOCUMENT_COLUMNS, "valid"), batch_id)

    _run(delivery_stream(spark, source_dir), handle, os.path.join(out_dir, "_checkpoint"))


def ingested_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current decodable documents of a streaming ingest."""
    latest = ChangeLog(spark, out_dir, "documents").latest()
    if latest is None:
        raise RuntimeError(f"no committed batches below {out_dir}")
    return latest.filter("valid").select(*DOCUMENT_COLUMNS)


def ingest_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Paths whose current delivery is not valid UTF-8."""
    latest = ChangeLog(spark, out_dir, "documents").latest()
    return latest.filter(~F.col("valid")).select("path", "file_id", "corpus", "arrived_at")


# --- labelling -------------------------------------------------------------------


def run_apply_model(spark: SparkSession, source_dir: str, out_dir: str, model: SavedModel, resources: LanguageResources) -> None:
    """Label incoming files of the model's corpus as they land; predictions go to a change log."""
    log = ChangeLog(spark, out_dir, "predictions")
    labels = model.class_ids().select(F.col("id").alias("class_id"), "label")

    def handle(batch: DataFrame, batch_id: int) -> None:
        mine = batch.filter((F.col("root") == "incoming") & (F.col("corpus") == model.corpus))
        state = current_state(mine).select("path", "file_id", "arrived_at", "file_name", "lang", "text", "valid")
        valid = state.filter("valid")
        scored = score_documents(valid, model, resources, keys=["path", "file_id", "arrived_at", "file_name", "lang"])
        labelled = scored.join(F.broadcast(labels), on="class_id", how="left").select(
            "path", "file_id", "arrived_at", "file_name", "class_id",
            F.coalesce("label", F.col("class_id").cast("string")).alias("label"), F.lit(True).alias("valid"),
        )
        invalid = state.filter(~F.col("valid")).select(
            "path", "file_id", "arrived_at", "file_name", F.lit(None).cast("int").alias("class_id"),
            F.lit(None).cast("string").alias("label"), F.lit(False).alias("valid"),
        )
        log.write(labelled.unionByName(invalid), batch_id)

    _run(delivery_stream(spark, source_dir), handle, os.path.join(out_dir, "_checkpoint"))


def current_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest prediction per path of a streaming labelling job (quarantined paths left out)."""
    latest = ChangeLog(spark, out_dir, "predictions").latest()
    if latest is None:
        raise RuntimeError(f"no committed batches below {out_dir}")
    return latest.filter("valid").select("path", "file_name", "class_id", "label")


# --- readability -------------------------------------------------------------------


def run_readability(spark: SparkSession, source_dir: str, out_dir: str, easy_words: DataFrame) -> None:
    """Profile every delivered file as it lands; measures go to a change log."""
    log = ChangeLog(spark, out_dir, "readability")

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = current_state(batch).select("path", "file_id", "arrived_at", "lang", "text", "valid")
        measured = readability(state.filter("valid"), easy_words, ["path", "file_id", "arrived_at"]).select(
            "path", "file_id", "arrived_at", "lexicon_count", "sentence_count", "flesch_reading_ease",
            "difficult_words", "grade", F.lit(True).alias("valid"),
        )
        invalid = state.filter(~F.col("valid")).select(
            "path", "file_id", "arrived_at", F.lit(None).cast("long").alias("lexicon_count"),
            F.lit(None).cast("long").alias("sentence_count"), F.lit(None).cast("double").alias("flesch_reading_ease"),
            F.lit(None).cast("long").alias("difficult_words"), F.lit(None).cast("int").alias("grade"), F.lit(False).alias("valid"),
        )
        log.write(measured.unionByName(invalid), batch_id)

    _run(delivery_stream(spark, source_dir), handle, os.path.join(out_dir, "_checkpoint"))


def current_readability(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = ChangeLog(spark, out_dir, "readability").latest()
    if latest is None:
        raise RuntimeError(f"no committed batches below {out_dir}")
    return latest.filter("valid").select("path", "lexicon_count", "sentence_count", "flesch_reading_ease", "difficult_words", "grade")


# --- document frequency --------------------------------------------------------------


def _term_changes(_, deliveries: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Terms that a path's current document gains (+1) and loses (-1) by new deliveries."""
    known = state.get if state.exists else None
    current = known
    for part in deliveries:
        for row in part.itertuples():
            if current is None or (row.arrived, row.file_id) > tuple(current[:2]):
                current = (row.arrived, row.file_id, row.corpus, list(row.terms))
    if current is not known:
        state.update(current)
        for version, delta in ((known, -1), (current, 1)):
            if version is not None and len(version[3]):
                yield pd.DataFrame({"corpus": version[2], "term": list(version[3]), "delta": delta})


def run_document_frequency(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """Keep per corpus and term the number of current labelled documents containing it.

    The state of the stream holds the terms of each path's current version: a
    newer delivery retracts the old document's terms (-1 each) and adds its own
    (+1 each, if decodable); an older one changes nothing.  A batch touches the
    state of its own paths only.  Term changes go to a ``deltas`` log.
    """
    log = ChangeLog(spark, out_dir, "deltas")
    files = delivery_stream(spark, source_dir).filter(F.col("root") == "labelled")
    text = F.when(is_utf8(F.col("content")), decoded(F.col("content"))).otherwise("")
    versions = files.select(
        "path", "file_id", F.unix_micros("arrived_at").alias("arrived"), "corpus", F.array_distinct(clean_tokens(text)).alias("terms")
    )
    changes = versions.groupBy("path").applyInPandasWithState(
        _term_changes, "corpus string, term string, delta long", "arrived long, file_id long, corpus string, terms array<string>",
        "append", GroupStateTimeout.NoTimeout,
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.groupBy("corpus", "term").agg(F.sum("delta").alias("delta")), batch_id)

    _run(changes, handle, os.path.join(out_dir, "_checkpoint"))


def current_document_frequency(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(corpus, term, df)`` after all processed batches; terms with df 0 are absent."""
    deltas = ChangeLog(spark, out_dir, "deltas").read()
    if deltas is None:
        raise RuntimeError(f"no committed batches below {out_dir}")
    return deltas.groupBy("corpus", "term").agg(F.sum("delta").alias("df")).filter(F.col("df") > 0)

