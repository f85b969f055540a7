"""Model selection: the best candidate is refitted, saved, and usable as a saved model."""

import os

import pytest

from lexiflow.operators.scoring import SavedModel, score_documents
from lexiflow.plans import corpus_jobs, training_jobs


def test_best_candidate_is_saved_and_labels_its_own_corpus(spark, sf0001, tmp_path):
    out = str(tmp_path / "best")
    ranked = training_jobs.grid_search(spark, sf0001, grid="live", score_name="accuracy", out_dir=out, model_id=5).collect()
    assert [row.score_name for row in ranked] == ["accuracy"] and ranked[0].is_best
    model = SavedModel.load(*[spark.read.parquet(os.path.join(out, name)) for name in ("models", "model_weights", "model_classes")], 5)
    docs = corpus_jobs.labelled(spark, sf0001, "reviews").select("path", "label_name", "text")
    labels = {row.id: row.label for row in model.class_ids().collect()}
    scored = score_documents(docs, model, corpus_jobs.language_resources(spark, sf0001)).select("label_name", "class_id").collect()
    right = sum(row.label_name == labels[row.class_id] for row in scored)
    names = [row.label_name for row in scored]
    assert right > max(map(names.count, names)), "no better than always naming the largest class"


def test_unknown_score_is_refused(spark, sf0001):
    with pytest.raises(ValueError, match="unknown score"):
        training_jobs._scores(spark.range(1).selectExpr("0 fold", "0 label_id", "0 prediction"), ["fold"], 3, "f1")


def test_a_score_takes_few_tasks(spark):
    """A cross-validation asks for a score per fold and setting, so its fixed cost counts."""
    pred = spark.range(12).selectExpr("cast(id % 2 as int) label_id", "cast(id % 3 = 1 as int) prediction").repartition(3)
    context = spark.sparkContext
    context.setJobGroup("one-score", "one score")
    try:
        assert training_jobs.selection_score(pred, 2, "accuracy") == 0.5
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup("one-score") for stage in tracker.getJobInfo(job).stageIds}
    assert sum(info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info) <= 20
