"""Model selection on small made-up corpora: shared counts, failing folds, and whole training jobs."""

import os
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from lexiflow.operators.analysis import LanguageResources
from lexiflow.operators.metrics import SELECTION_SCORES
from lexiflow.operators.scoring import SavedModel, score_documents
from lexiflow.plans import training_jobs

FILES = (
    "file_id bigint, path string, root string, corpus string, lang string, folder string, file_name string, content binary, "
    "size_bytes bigint, modified_at timestamp, arrived_at timestamp"
)
GRID = "grid string, candidate_id int, k int, min_df double, ngram_lo int, ngram_hi int, stop_words boolean, use_idf boolean, c double, class_weight string"


def write_tables(spark, folder, texts, grid):
    """Tables of one corpus: ``texts`` are (class, file name, text), ``grid`` candidates without their grid's name."""
    day = datetime(2024, 1, 1)
    rows = [(i, f"labelled/made/{label}/{name}", "labelled", "made", "en", label, name, text.encode(), len(text), day, day) for i, (label, name, text) in enumerate(texts)]
    spark.createDataFrame(rows, FILES).write.parquet(f"{folder}/corpus_files.parquet")
    spark.createDataFrame([("g", number, *row) for number, row in enumerate(grid)], GRID).write.parquet(f"{folder}/grid_candidates.parquet")
    spark.createDataFrame([("en", "words", "word")], "lang string, token string, stem string").write.parquet(f"{folder}/stems.parquet")
    spark.createDataFrame([("en", "the")], "lang string, word string").write.parquet(f"{folder}/stop_words.parquet")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Two classes whose texts share most words."""
    chooser = np.random.default_rng(3)
    shared, own = [f"s{chr(97 + i)}" for i in range(20)], {"left": ["la", "lb", "lc"], "right": ["ra", "rb"]}
    texts = [
        (label, f"{'abcde'[i % 5]}_{i}.txt", " ".join([*chooser.choice(shared, 8), *chooser.choice(words, i % 3), f"only{chr(97 + i % 26)}"]))
        for label, words in own.items()
        for i in range(40)
    ]
    folder = str(tmp_path_factory.mktemp("corpus"))
    grid = [(None, 1.0, 1, 1, False, True, 1.0, None), (10, 2.0, 1, 2, True, False, 10.0, "balanced"), (None, 1000.0, 1, 1, False, True, 1.0, None)]
    write_tables(spark, folder, texts, grid)
    return folder


def test_a_candidate_that_cannot_be_fitted_is_never_chosen(spark, corpus):
    rows = {row.candidate_id: row for row in training_jobs.grid_search(spark, corpus, "made", "g").collect()}
    assert rows[2].mean_score is None and rows[2].rank == 3 and not rows[2].is_best
    assert sum(row.is_best for row in rows.values()) == 1 and min(rows[0].mean_score, rows[1].mean_score) > 0.5


def test_a_fold_without_a_model_leaves_the_others(spark, tmp_path):
    """With folds by author, only the documents of authors a and b share a word often enough for ``min_df``."""
    texts = [("xy"[i % 2], f"{author}_{i}.txt", f"{'shared' if author != 'c' else 'rare' + chr(97 + i)} {'xy'[i % 2]}") for author, n in (("a", 12), ("b", 11), ("c", 10)) for i in range(n)]
    write_tables(spark, str(tmp_path), texts, [(None, 0.75, 1, 1, False, True, 1.0, None)])
    rows = training_jobs.nested_cv(spark, str(tmp_path), "made", "g", folds="group", report_scores=("accuracy", "recall_weighted")).collect()
    folds = {row.outer_fold: row for row in rows if row.stat == "fold"}
    assert [folds[fold].status for fold in range(3)] == ["no candidate could be fitted"] * 2 + ["fitted"]
    assert folds[0].test_score is None and folds[2].accuracy == folds[2].recall_weighted == 0.5
    assert {row.stat: row.accuracy for row in rows if row.stat != "fold"} == {"mean": 0.5, "std": 0.0}


def test_training_job_saves_models_that_repeat_its_results(spark, corpus, tmp_path):
    """Saved fold models give the held-out documents the labels that the written reports count."""
    out = str(tmp_path / "out")
    summary = {row.outer_fold: row for row in training_jobs.train_and_evaluate(spark, corpus, "made", "g", out_dir=out, scheme="ovr", stemmed=False).collect() if row.stat == "fold"}
    read = lambda name: spark.read.parquet(os.path.join(out, "experiment", name))
    docs, names = training_jobs.corpus_for_training(spark, corpus, "made")
    folds = {row.path: row.fold for row in training_jobs.stratified_folds(docs.select("path", "label_name")).collect()}
    resources = training_jobs.language_resources(spark, corpus)
    assert read("grid").count() == 9 and read("inner_scores").count() == 27 and read("keywords").select("outer_fold").distinct().count() == 3
    for fold, row in summary.items():
        tables = [spark.read.parquet(os.path.join(out, "models", f"outer_fold={fold}", name)) for name in ("models", "model_weights", "model_classes")]
        model = SavedModel.load(*tables, fold + 1)
        assert model.settings.stemmed is False
        scored = score_documents(docs.select("path", "label_id", "text"), model, resources).collect()
        cells = Counter((doc.label_id, doc.class_id) for doc in scored if folds[doc.path] == fold)
        written = {(cell.label_id, cell.prediction): cell.n for cell in read("confusion").where(F.col("outer_fold") == fold).collect()}
        assert {cell: n for cell, n in written.items() if n} == dict(cells)
        right = sum(n for (label, guess), n in cells.items() if label == guess)
        assert row.accuracy == pytest.approx(right / sum(cells.values()))
        report = {line.row: line.f1 for line in read("report").where(F.col("outer_fold") == fold).collect()}
        assert report["accuracy"] == pytest.approx(row.accuracy) and report[names[1]] == pytest.approx(row.test_score)
        best = read("best").where(F.col("outer_fold") == fold).first()
        assert best.candidate_id == row.candidate_id == read("scores").where((F.col("outer_fold") == fold) & F.col("is_best")).first().candidate_id


def test_final_model_labels_its_corpus(spark, corpus, tmp_path):
    out = str(tmp_path / "model")
    weights = training_jobs.final_model_fit(spark, corpus, "made", "g", out_dir=out, model_id=7)
    model = SavedModel.load(*[spark.read.parquet(os.path.join(out, name)) for name in ("models", "model_weights", "model_classes")], 7)
    docs, names = training_jobs.corpus_for_training(spark, corpus, "made")
    scored = score_documents(docs.select("path", "label_id", "text"), model, training_jobs.language_resources(spark, corpus))
    assert weights.where("term is null").count() == 1 and names == ["left", "right"] and model.lang == "en"
    assert scored.where("class_id = label_id").count() > 60



def test_every_selection_score_judges_a_callers_pipeline(spark, corpus):
    """Each score of the menu equals its plain definition, and picks the setting that learns something."""
    cells = {(0, 0): 5, (0, 1): 2, (1, 0): 1, (1, 1): 3}
    pred = spark.createDataFrame([(float(label), float(guess)) for (label, guess), n in cells.items() for _ in range(n)], "label double, prediction double")
    precision, recall, f1 = [5 / 6, 3 / 5], [5 / 7, 3 / 4], [10 / 13, 6 / 9]
    weighted = lambda values: (7 * values[0] + 4 * values[1]) / 11
    wanted = {
        "accuracy": 8 / 11, "f1": f1[1], "precision": precision[1], "recall": recall[1], "f1_weighted": weighted(f1), "precision_weighted": weighted(precision),
        "recall_weighted": weighted(recall), "f1_macro": sum(f1) / 2, "f1_micro": 8 / 11, "balanced_accuracy": sum(recall) / 2, "jaccard_weighted": weighted([5 / 8, 3 / 6]),
    }
    assert {name: training_jobs.SelectionScore(name, 2).evaluate(pred) for name in SELECTION_SCORES} == pytest.approx(wanted)
    stages = training_jobs.default_stages()
    maps = [{stages[-1].regParam: value} for value in (1e6, 0.01)]
    rows = training_jobs.custom_model_selection(spark, corpus, "made", stages, maps, "jaccard_weighted").collect()
    assert [row.is_best for row in rows] == [False, True] and rows[1].mean_score > rows[0].mean_score
    with pytest.raises(ValueError, match="unknown score"):
        training_jobs.SelectionScore("f1", 3)
