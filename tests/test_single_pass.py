"""Reports on saved models label every document once, however often they read the labels."""

import pytest
from pyspark.sql import functions as F

from lexiflow.operators import metrics as M
from lexiflow.plans import model_jobs


@pytest.fixture
def labels(spark):
    """Six labelled documents of one model, and how often one was read."""
    reads = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def read(label):
        reads.add(1)
        return label

    rows = [(7, label, guess, guess - 0.4 * label) for label, guess in [(0, 0), (0, 1), (1, 1), (1, 1), (1, 0), (0, 0)]]
    table = spark.createDataFrame(rows, "model_id bigint, label_id int, prediction int, margin double").repartition(2)
    return table.withColumn("label_id", read.asNondeterministic()("label_id")), reads


def test_scores_of_a_confusion_matrix(spark, monkeypatch, labels):
    pred, reads = labels
    classes = spark.createDataFrame([(7, n, str(n), 2) for n in (0, 1)], "model_id bigint, class_id int, label string, n_classes int")
    monkeypatch.setattr(model_jobs, "all_predictions", lambda *_: pred)
    monkeypatch.setattr(model_jobs, "_corpus_classes", lambda *_: classes)
    [row] = model_jobs.binary_metrics(spark, "").collect()
    assert (row.precision, row.recall, reads.value) == (2 / 3, 2 / 3, 6)


def test_ranking_scores(labels):
    pred, reads = labels
    M.ranking_scores(pred.select("model_id", "margin", (F.col("label_id") == 1).alias("positive")), ["model_id"]).collect()
    assert reads.value == 6
