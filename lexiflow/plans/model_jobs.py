"""Jobs with saved models: labelling documents, storing models, and evaluation reports."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiflow.operators import metrics as M
from lexiflow.operators.analysis import AnalysisSettings, analyze
from lexiflow.operators.features import l2_normalize, term_counts, tfidf, vocabulary
from lexiflow.operators.folds import class_index, stratified_folds
from lexiflow.operators.scoring import SavedModel, decode_ids, score_with_models
from lexiflow.plans.corpus_jobs import corpus_files, labelled, language_resources
from lexiflow.session import materialize, new_scratch_dir, read_table
from lexiflow.sources import corpus as C

REPORT_NAME_WIDTH = 100
REPORT_LABEL_WIDTH = 10


def model_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The ``models``, ``model_weights`` and ``model_classes`` tables."""
    return (
        read_table(spark, data_dir, "models"),
        read_table(spark, data_dir, "model_weights"),
        read_table(spark, data_dir, "model_classes"),
    )


def model_ids(spark: SparkSession, data_dir: str, model_id: int | None) -> list[int]:
    """The requested model, or every saved model (a short list of ids)."""
    if model_id is not None:
        return [int(model_id)]
    models = read_table(spark, data_dir, "models")
    return [int(r["model_id"]) for r in models.select("model_id").orderBy("model_id").collect()]


def load_model(spark: SparkSession, data_dir: str, model_id: int) -> SavedModel:
    return SavedModel.load(*model_tables(spark, data_dir), model_id)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- labelling --------------------------------------------------------------


def models_and_files(spark: SparkSession, data_dir: str, model_id: int | None, files: DataFrame | None = None) -> tuple[list[SavedModel], DataFrame]:
    """The requested model, or every saved one, and the files of their corpora."""
    models = [load_model(spark, data_dir, number) for number in model_ids(spark, data_dir, model_id)]
    files = files if files is not None else corpus_files(spark, data_dir)
    return models, files.where(F.col("corpus").isin(sorted({model.corpus for model in models})))


def all_predictions(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """``(model_id, path, label_id, prediction, scores)`` of every saved model (or one) on its own labelled corpus."""
    models, files = models_and_files(spark, data_dir, model_id)
    docs = C.read_labelled_corpus(files).where("label_name is not null").select("corpus", "path", "label_name", "text")
    ids = class_index(docs.select("corpus", "label_name"), by=["corpus"]).select("corpus", "label_name", F.col("class_id").alias("label_id"))
    scored = score_with_models(docs, models, language_resources(spark, data_dir), ["corpus", "path", "label_name"])
    return scored.join(F.broadcast(ids), on=["corpus", "label_name"]).select(
        "model_id", "path", "label_id", F.col("class_id").alias("prediction"), "scores"
    )


def predict(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """True class id and predicted class id of each labelled document of the model's corpus.

    Without ``model_id`` every saved model labels its own corpus.
    """
    return all_predictions(spark, data_dir, model_id).select("path", "label_id", "prediction")


def label_incoming(spark: SparkSession, data_dir: str, model_id: int | None = None, files: DataFrame | None = None) -> DataFrame:
    """``(path, file_name, class_id, label)`` for current incoming files of each model's corpus (or one model's)."""
    models, files = models_and_files(spark, data_dir, model_id, files)
    docs = C.read_documents(files).select("corpus", "path", "file_name", "text")
    scored = score_with_models(docs, models, language_resources(spark, data_dir), ["path", "file_name"])
    labels = _union([model.class_ids() for model in models]).select("model_id", F.col("id").alias("class_id"), "label")
    return scored.join(F.broadcast(labels), on=["model_id", "class_id"], how="left").select(
        "path", "file_name", "class_id", F.coalesce("label", F.col("class_id").cast("string")).alias("label")
    )


def report_line(name: F.Column, label: F.Column) -> F.Column:
    """``name`` padded to 100, a ``'  |  '`` separator, ``label`` padded to 10 (never cut)."""
    return F.format_string(f"%-{REPORT_NAME_WIDTH}s  |  %-{REPORT_LABEL_WIDTH}s", name, label)


def write_prediction_outputs(spark: SparkSession, labels: DataFrame, out_dir: str) -> DataFrame:
    """Write the predictions table and the fixed-width text report; return the table read back."""
    table_dir = os.path.join(out_dir, "predictions")
    labels.write.mode("errorifexists").parquet(table_dir)
    header = f"{'File name':<{REPORT_NAME_WIDTH}}  |  {'Label':<{REPORT_LABEL_WIDTH}}"
    head = spark.createDataFrame([(header + "\n" + "-" * len(header),)], "value string").coalesce(1)
    body = spark.read.parquet(table_dir).select(report_line(F.col("file_name"), F.col("label")).alias("value"))
    # The head is the first partition of the union and so the start of the first part file.
    head.union(body).write.mode("errorifexists").text(os.path.join(out_dir, "report"))
    return spark.read.parquet(table_dir)


def apply_saved_model(
    spark: SparkSession, data_dir: str, model_id: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Label incoming documents with a saved model (each model on its own corpus when none is named).

    Writes a predictions table and a fixed-width text report below ``out_dir``.
    """
    labels = label_incoming(spark, data_dir, model_id)
    out_dir = out_dir or new_scratch_dir(spark, "predictions")
    return write_prediction_outputs(spark, labels, out_dir)


def write_predictions(spark: SparkSession, data_dir: str, model_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Predictions with their fixed-width report line, after writing both outputs."""
    labels = apply_saved_model(spark, data_dir, model_id, out_dir)
    return labels.select("path", "file_name", "label", report_line(F.col("file_name"), F.col("label")).alias("line"))


def vectorize_unseen(
    spark: SparkSession, data_dir: str, corpus: str = "reviews", use_idf: bool = True,
    settings: AnalysisSettings = AnalysisSettings(),
) -> DataFrame:
    """Weights of new documents under a vocabulary and IDF fitted on the labelled documents."""
    resources = language_resources(spark, data_dir)
    train = labelled(spark, data_dir, corpus, with_class=False).select("path", "lang", "text")
    train_counts = term_counts(analyze(train, settings, resources, keys=["path", "lang"]), ["path"])
    vocab = vocabulary(train_counts, train.select("path"), [], 1, with_ids=False)
    new = C.read_documents(corpus_files(spark, data_dir), corpus).select("path", "lang", "text")
    new_terms = analyze(new, settings, resources, keys=["path", "lang"])
    scaled = l2_normalize(tfidf(term_counts(new_terms, ["path"]), vocab, [], use_idf), ["path"])
    return new_terms.select("path").join(scaled.select("path", "term", "weight"), on="path", how="left")


# --- model tables -----------------------------------------------------------


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class name of every class id used by a saved model; the id as text when it has none."""
    _, weights, classes = model_tables(spark, data_dir)
    ids = weights.select("model_id", F.col("class_id").alias("id")).unionByName(
        weights.filter(F.col("other_id").isNotNull()).select("model_id", F.col("other_id").alias("id"))
    ).distinct()
    return decode_ids(ids, classes).select("model_id", F.col("id").alias("class_id"), "label")


def save_model(spark: SparkSession, model: SavedModel, models: DataFrame, out_dir: str) -> None:
    """Write a model's settings, weight rows and class names as Parquet tables."""
    models.filter(F.col("model_id") == model.model_id).write.mode("errorifexists").parquet(os.path.join(out_dir, "models"))
    model.weights.write.mode("errorifexists").parquet(os.path.join(out_dir, "model_weights"))
    model.classes.write.mode("errorifexists").parquet(os.path.join(out_dir, "model_classes"))


def save_load_model(spark: SparkSession, data_dir: str, model_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Store saved models as tables and return the weight rows read back from storage."""
    models, _, _ = model_tables(spark, data_dir)
    out_dir = out_dir or new_scratch_dir(spark, "models")
    ids = model_ids(spark, data_dir, model_id)
    for m in ids:
        save_model(spark, load_model(spark, data_dir, m), models, os.path.join(out_dir, f"model_id={m}"))
    reloaded = _union([spark.read.parquet(os.path.join(out_dir, f"model_id={m}", "model_weights")) for m in ids])
    return reloaded.select("model_id", "class_id", "other_id", "term", "idf", "coef")


# --- evaluation ------------------------------------------------------------


def _corpus_classes(spark: SparkSession, data_dir: str, model_id: int | None) -> DataFrame:
    """``(model_id, class_id, label, n_classes)``: classes of each model's corpus in name order."""
    models = read_table(spark, data_dir, "models").select("model_id", "corpus")
    if model_id is not None:
        models = models.filter(F.col("model_id") == model_id)
    docs = labelled(spark, data_dir, None).select("corpus", "label_name")
    idx = class_index(docs, by=["corpus"])
    return models.join(idx, on="corpus").select(
        "model_id", "class_id", F.col("label_name").alias("label"), "n_classes"
    )


def _confusion(spark: SparkSession, data_dir: str, model_id: int | None) -> DataFrame:
    """The confusion matrix of every model; scores read it several times, so the documents are labelled once and it is kept."""
    pred = all_predictions(spark, data_dir, model_id)
    classes = _corpus_classes(spark, data_dir, model_id)
    return materialize(M.confusion_matrix(pred, classes, ["model_id"]))


def _first_model(spark: SparkSession, data_dir: str, model_id: int | None) -> int:
    return model_id if model_id is not None else model_ids(spark, data_dir, None)[0]


def confusion_matrix(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Counts of true by predicted class for one model (the first saved model by default)."""
    m = _first_model(spark, data_dir, model_id)
    return _confusion(spark, data_dir, m).select("label_id", "prediction", "n")


def confusion_normalized(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Confusion cells as shares of their true-class totals."""
    m = _first_model(spark, data_dir, model_id)
    return M.confusion_normalized(_confusion(spark, data_dir, m), ["model_id"]).select("label_id", "prediction", "n", "share")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled documents each saved model predicts correctly."""
    return M.accuracy(all_predictions(spark, data_dir), ["model_id"]).select("model_id", "n", "accuracy")


def _two_class_models(spark: SparkSession, data_dir: str) -> list[int]:
    classes = _corpus_classes(spark, data_dir, None)
    return [int(r["model_id"]) for r in classes.filter(F.col("n_classes") == 2).select("model_id").distinct().collect()]


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of class 1 for each two-class model."""
    conf = _confusion(spark, data_dir, None)
    two = _corpus_classes(spark, data_dir, None).filter(F.col("n_classes") == 2).select("model_id").distinct()
    return M.binary_metrics(conf.join(two, on="model_id"), ["model_id"]).select("model_id", "precision", "recall", "f1")


def averaged_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted, macro and micro precision, recall and F1 per model."""
    return M.averaged_metrics(_confusion(spark, data_dir, None), ["model_id"]).select(
        "model_id", "average", "precision", "recall", "f1"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and summary rows of precision, recall, F1 and support per model."""
    names = _corpus_classes(spark, data_dir, None).select("model_id", "class_id", "label")
    return M.classification_report(_confusion(spark, data_dir, None), names, ["model_id"])


def selection_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score of the selection menu per model, flagging the one used for selection."""
    n_classes = _corpus_classes(spark, data_dir, None).select("model_id", "n_classes").distinct()
    return M.selection_scores(_confusion(spark, data_dir, None), n_classes, ["model_id"]).select(
        "model_id", "score_name", "value", "selected"
    )


def ranking_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC and average precision from the margins of each two-class model."""
    frames = []
    for m in _two_class_models(spark, data_dir):
        model = load_model(spark, data_dir, m)
        pred = all_predictions(spark, data_dir, m)
        score = F.element_at(F.col("scores"), 1)["score"]
        margin = -score if model.rule == "vote" else score
        frames.append(pred.select("model_id", margin.alias("margin"), (F.col("label_id") == 1).alias("positive")))
    return M.ranking_scores(_union(frames), ["model_id"]).select("model_id", "roc_auc", "average_precision")


def fold_score_summary(
    spark: SparkSession, data_dir: str, model_id: int | None = None, k: int = 3, seed: str = "0"
) -> DataFrame:
    """Held-out accuracy and weighted F1 of a saved model per stratified fold, with mean and deviation."""
    m = _first_model(spark, data_dir, model_id)
    model = load_model(spark, data_dir, m)
    docs = labelled(spark, data_dir, model.corpus).select("path", "label_name")
    folds = stratified_folds(docs, k=k, seed=seed).select("path", "fold")
    pred = all_predictions(spark, data_dir, m).join(folds, on="path")
    classes = _corpus_classes(spark, data_dir, m).select("model_id", "class_id")
    fold_classes = classes.select("class_id").withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    conf = M.confusion_matrix(pred, fold_classes, ["fold"])
    f1w = M.averaged_metrics(conf, ["fold"]).filter(F.col("average") == "weighted").select("fold", F.col("f1").alias("f1_weighted"))
    per_fold = M.accuracy(pred, ["fold"]).join(f1w, on="fold").select(
        F.col("fold").cast("int").alias("fold"), F.lit("fold").alias("stat"), "accuracy", "f1_weighted"
    )
    summary = per_fold.agg(
        F.avg("accuracy").alias("ma"), F.stddev_pop("accuracy").alias("sa"),
        F.avg("f1_weighted").alias("mf"), F.stddev_pop("f1_weighted").alias("sf"),
    )
    stats = summary.select(
        F.inline(
            F.array(
                F.struct(F.lit(None).cast("int").alias("fold"), F.lit("mean").alias("stat"), F.col("ma").alias("accuracy"), F.col("mf").alias("f1_weighted")),
                F.struct(F.lit(None).cast("int").alias("fold"), F.lit("std").alias("stat"), F.col("sa").alias("accuracy"), F.col("sf").alias("f1_weighted")),
            )
        )
    )
    return per_fold.unionByName(stats)


# --- reference SQL ---------------------------------------------------------------

DECODE_LABELS_SQL = """
WITH ids AS (
  SELECT DISTINCT model_id, class_id AS id FROM model_weights
  UNION SELECT DISTINCT model_id, other_id FROM model_weights WHERE other_id IS NOT NULL
)
SELECT i.model_id, CAST(i.id AS INTEGER) AS class_id, coalesce(c.class_name, CAST(i.id AS VARCHAR)) AS label
FROM ids i LEFT JOIN (SELECT DISTINCT model_id, class_id, class_name FROM model_classes) c
  ON c.model_id = i.model_id AND c.class_id = i.id
"""

SAVED_WEIGHTS_SQL = "SELECT model_id, class_id, other_id, term, idf, coef FROM model_weights"
