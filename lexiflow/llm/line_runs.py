"""Removal of passages that repeat earlier passages line by line.

A document is a sequence of line ids.  Prefix doubling names the runs of 1, 2,
4, ... lines at each line: a run of twice the length is named by its halves.
Names are hashes, so each task doubles the documents it reads and no exchange
is needed between steps.  Suffixes with equal names are the suffix array's
intervals of common prefixes.  Passages are compared at the depth where they
reach a minimum number of words; that bounds the doubling steps whatever the
size of the corpus, and overlapping matches join into maximal repeated runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiflow.llm.common import slices, stored
from lexiflow.session import read_table

MIN_WORDS = 50
_PASSAGE = "doc_id bigint, text_key bigint, start int, lines int, head bigint, tail bigint"


def _doubled(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of runs from the names of their halves."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + (right ^ (right >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def passages_of(text: str | None, min_words: int) -> tuple[np.ndarray, ...]:
    """Shortest passages of at least ``min_words`` words that start or end at each line.

    Lines without a word do not count.  Returns start line, number of lines, and
    the names of the longest power-of-two runs at the passage's head and tail;
    together the two runs cover the passage.
    """
    lines = [line for line in map(str.strip, (text or "").split("\n")) if line]
    total = np.concatenate([[0], np.cumsum([len(line.split()) for line in lines])]).astype(np.int64)
    if total[-1] < min_words:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    begins = np.arange(np.searchsorted(total, total[-1] - min_words, side="right"))
    stops = np.arange(np.searchsorted(total, min_words), len(total))
    places = len(total)
    spans = np.unique(
        np.concatenate(
            [
                begins * places + np.searchsorted(total, total[begins] + min_words),
                (np.searchsorted(total, total[stops] - min_words, side="right") - 1) * places + stops,
            ]
        )
    )
    start, count = spans // places, spans % places - spans // places
    level = np.frexp(count)[1] - 1
    head, tail = np.empty(len(start), np.uint64), np.empty(len(start), np.uint64)
    names = np.array([xxhash.xxh64_intdigest(line.encode("utf-8", "surrogatepass")) for line in lines], dtype=np.uint64)
    for step in range(level.max() + 1):
        if step:
            half = 1 << step - 1
            names = _doubled(names[:-half], names[half:])
        here = level == step
        head[here] = names[start[here]]
        tail[here] = names[start[here] + count[here] - (1 << step)]
    return start, count, head, tail


def passages(docs: DataFrame, min_words: int) -> DataFrame:
    """The named passages of all rows of ``docs`` (``doc_id``, ``text_key``, ``text``)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [passages_of(text.as_py(), min_words) for text in batch["text"]]
            row = np.repeat(np.arange(len(found)), [len(start) for start, *_ in found])
            start, count, head, tail = (np.concatenate(column) for column in zip(*found))
            columns = [
                batch["doc_id"].take(pa.array(row)),
                batch["text_key"].take(pa.array(row)),
                pa.array(start.astype(np.int32)),
                pa.array(count.astype(np.int32)),
                pa.array(head.view(np.int64)),
                pa.array(tail.view(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "start", "lines", "head", "tail"])

    return docs.select("doc_id", "text_key", "text").mapInArrow(run, _PASSAGE)


def later_copies(docs: DataFrame, min_words: int) -> DataFrame:
    """Line ranges of each document that belong to later copies of a passage.

    The copy with the smallest (``doc_id``, ``text_key``, start line) is the
    first one, rows without ``doc_id`` coming first of all.  Where a document
    repeats itself with an overlap, the lines of the first copy stay.
    """
    found = stored(passages(docs, min_words), "passages")
    name = ["lines", "head", "tail"]
    place = F.struct("doc_id", "text_key", "start")
    first = found.groupBy(*name).agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    same = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.text_key") == F.col("text_key"))
    begin = F.when(same, F.greatest("start", F.col("first.start") + F.col("lines"))).otherwise(F.col("start"))
    return (
        found.join(first, name)
        .where(place > F.col("first"))
        .select("doc_id", "text_key", begin.alias("begin"), (F.col("start") + F.col("lines")).alias("end"))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))
    )


def without_lines(text: str, ranges: list[dict]) -> tuple[str, int]:
    """``text`` without the given ranges of its worded lines, and the number of lines removed."""
    lines = text.split("\n")
    worded = np.array([i for i, line in enumerate(lines) if line.strip()], dtype=np.int64)
    change = np.zeros(len(worded) + 1, np.int64)
    for span in ranges:
        change[span["begin"]] += 1
        change[span["end"]] -= 1
    removed = set(worded[np.cumsum(change)[:-1] > 0].tolist())
    return "\n".join(line for i, line in enumerate(lines) if i not in removed), len(removed)


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated passages cut out of ``text``.

    A passage is a run of whole lines with at least ``min_words`` words in all;
    shorter repeats stay.  All columns of ``docs`` are kept, ``removed_lines``
    is added (it replaces a column of that name).  A document that is a copy
    from its first to its last line keeps its row with an empty text.  Null and
    empty texts stay as they are.  Rows equal in ``doc_id`` and text are one
    document and are treated alike.
    """
    key = F.xxhash64(F.lit(0), F.col("row.text"))
    rows = docs.select(F.struct(*[docs[name] for name in docs.columns if name != "removed_lines"]).alias("row"))
    keyed = rows.select("row", F.col("row.doc_id").cast("bigint").alias("doc_id"), key.alias("text_key"), F.col("row.text").alias("text"))
    copies = later_copies(keyed, min_words).withColumnsRenamed({"doc_id": "of_id", "text_key": "of_key"})

    @F.pandas_udf("text string, removed int")
    def cut(texts, ranges):
        import pandas as pd

        pairs = [(text, 0) if spans is None else without_lines(text, spans) for text, spans in zip(texts, ranges)]
        return pd.DataFrame(pairs, columns=["text", "removed"])

    joined = keyed.join(copies, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_key")), "left")
    changed = joined.where("ranges is not null").withColumn("cut", cut("text", "ranges"))
    kept = joined.where("ranges is null").withColumn("cut", F.struct(F.col("text").alias("text"), F.lit(0).alias("removed")))
    columns = [F.col("cut.text").alias("text") if name == "text" else F.col(f"row.`{name}`") for name in rows.schema["row"].dataType.names]
    return kept.unionByName(changed).select(*columns, F.col("cut.removed").alias("removed_lines"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table without later copies of passages of 50 or more words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, MIN_WORDS)
