"""Landed files are taken together up to a size, with the same result."""

import datetime
import os

from lexiflow.sources.corpus import CORPUS_FILE_SCHEMA
from lexiflow.streaming import jobs


def test_small_files_share_a_batch(spark, tmp_path):
    when = [datetime.datetime(2026, 1, day) for day in (1, 2, 3)]
    # Made-up deliveries; the last one replaces the first.
    texts = [("a", "red apple"), ("b", "red leaf"), ("a", "green leaf")]
    landing = str(tmp_path / "landing")
    for number, (name, text) in enumerate(texts):
        row = (number, f"labelled/c/x/{name}", "labelled", "c", "en", "x", name, text.encode(), len(text), when[number], when[number])
        spark.createDataFrame([row], CORPUS_FILE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    jobs.run_document_frequency(spark, landing, str(tmp_path / "out"))
    assert {row.term: row.df for row in jobs.current_document_frequency(spark, str(tmp_path / "out")).collect()} == {"red": 1, "leaf": 2, "green": 1}
    assert len([name for name in os.listdir(tmp_path / "out" / "deltas") if name.startswith("batch=")]) == 1
