"""Spark jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

import os

import duckdb
import pandas as pd
import pytest

from lexiflow.plans import corpus_jobs, fold_jobs, model_jobs, training_jobs

TABLES = ["corpus_files", "grid_candidates", "model_weights", "model_classes", "models"]

CASES = [
    (corpus_jobs.read_labelled_corpus, corpus_jobs.READ_LABELLED_CORPUS_SQL),
    (corpus_jobs.read_documents, corpus_jobs.READ_DOCUMENTS_SQL),
    (corpus_jobs.quarantine_bad_files, corpus_jobs.QUARANTINE_REPORT_SQL),
    (corpus_jobs.class_index, corpus_jobs.CLASS_INDEX_SQL),
    (corpus_jobs.filter_classes, corpus_jobs.FILTER_CLASSES_SQL),
    (corpus_jobs.duplicate_texts, corpus_jobs.DUPLICATE_TEXTS_SQL),
    (fold_jobs.stratified_folds, fold_jobs.STRATIFIED_FOLDS_SQL),
    (fold_jobs.group_folds, fold_jobs.GROUP_FOLDS_SQL),
    (fold_jobs.class_weights, fold_jobs.CLASS_WEIGHTS_SQL),
    (model_jobs.decode_labels, model_jobs.DECODE_LABELS_SQL),
    (training_jobs.rank_candidates, training_jobs.RANK_CANDIDATES_SQL),
]


def _duck(sf_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_float_dtype(out[c]):
            out[c] = out[c].round(9)
        elif pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c], utc=True)
        else:
            out[c] = out[c].astype(object).where(out[c].notna(), None)
    return out.sort_values(list(out.columns), key=lambda s: s.astype(str)).reset_index(drop=True)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    got = job(spark, sf001).toPandas()
    want = _duck(sf001, sql)[list(got.columns)]
    a, b = _normal(got), _normal(want)
    assert len(a) == len(b)
    for c in a.columns:
        if pd.api.types.is_float_dtype(a[c]):
            assert ((a[c] - b[c]).abs().fillna(0) < 1e-9).all(), c
        else:
            assert a[c].astype(str).tolist() == b[c].astype(str).tolist(), c


def test_ingest_matches_reference_sql(spark, sf001):
    got = corpus_jobs.corpus_ingest_upsert(spark, sf001).toPandas()
    want = _duck(sf001, corpus_jobs.CURRENT_DOCUMENTS_SQL)
    assert sorted(got.path) == sorted(want.path)
    merged = got.merge(want, on="path", suffixes=("", "_ref"))
    assert (merged.text == merged.text_ref).all()
    assert (merged.file_id == merged.file_id_ref).all()
