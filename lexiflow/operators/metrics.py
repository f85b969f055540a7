"""Evaluation aggregates over ``(by.., label_id, prediction)`` rows.

All scores derive from the confusion matrix, one small table of
classes x classes cells per group (``by``: model, fold, candidate ...), so a
single job scores every group.  Zero denominators give 0, as the classical
definitions in the report do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from lexiflow.operators.ranking import running_totals
from lexiflow.session import materialize


def _div0(num: Column, den: Column) -> Column:
    """``num / den``, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_matrix(pred: DataFrame, classes: DataFrame, by: list[str]) -> DataFrame:
    """``by + (label_id, prediction, n)`` for every class pair of the group, zeros included.

    ``classes`` holds ``by + (class_id)``.
    """
    cells = pred.groupBy(*by, "label_id", "prediction").agg(F.count(F.lit(1)).alias("n"))
    rows = classes.select(*by, F.col("class_id").alias("label_id"))
    cols = classes.select(*by, F.col("class_id").alias("prediction"))
    if not by:
        raise ValueError("confusion_matrix needs at least one grouping column")
    grid = rows.join(cols, on=by)
    return grid.join(cells, on=[*by, "label_id", "prediction"], how="left").select(
        *by, "label_id", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def confusion_normalized(confusion: DataFrame, by: list[str]) -> DataFrame:
    """Add ``share``: each cell over its true-class total (null for an empty class)."""
    row_total = F.sum("n").over(Window.partitionBy(*by, "label_id"))
    return confusion.withColumn("share", F.try_divide(F.col("n").cast("double"), row_total.cast("double")))


def per_class(confusion: DataFrame, by: list[str]) -> DataFrame:
    """``by + (class_id, tp, support, predicted, precision, recall, f1, jaccard)``."""
    support = confusion.groupBy(*by, F.col("label_id").alias("class_id")).agg(F.sum("n").alias("support"))
    predicted = confusion.groupBy(*by, F.col("prediction").alias("class_id")).agg(F.sum("n").alias("predicted"))
    tp = confusion.filter(F.col("label_id") == F.col("prediction")).select(
        *by, F.col("label_id").alias("class_id"), F.col("n").alias("tp")
    )
    stats = support.join(predicted, on=[*by, "class_id"]).join(tp, on=[*by, "class_id"])
    return stats.select(
        *by,
        "class_id",
        "tp",
        "support",
        "predicted",
        _div0(F.col("tp"), F.col("predicted")).alias("precision"),
        _div0(F.col("tp"), F.col("support")).alias("recall"),
        _div0(2 * F.col("tp"), F.col("support") + F.col("predicted")).alias("f1"),
        _div0(F.col("tp"), F.col("support") + F.col("predicted") - F.col("tp")).alias("jaccard"),
    )


def accuracy(pred: DataFrame, by: list[str]) -> DataFrame:
    """``by + (n, accuracy)``."""
    return pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("label_id") == F.col("prediction")).cast("double")).alias("accuracy")
    )


def binary_metrics(confusion: DataFrame, by: list[str]) -> DataFrame:
    """Precision, recall and F1 of class id 1."""
    stats = per_class(confusion, by).filter(F.col("class_id") == 1)
    return stats.select(*by, "precision", "recall", "f1")


def averaged_metrics(confusion: DataFrame, by: list[str]) -> DataFrame:
    """``by + (average, precision, recall, f1)`` for weighted, macro and micro averages."""
    stats = per_class(confusion, by)
    sums = stats.groupBy(*by).agg(
        F.sum("support").alias("s"),
        F.sum(F.col("support") * F.col("precision")).alias("wp"),
        F.sum(F.col("support") * F.col("recall")).alias("wr"),
        F.sum(F.col("support") * F.col("f1")).alias("wf"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.sum("tp").alias("tp"),
        F.sum("predicted").alias("pp"),
    )
    micro_p = _div0(F.col("tp"), F.col("pp"))
    micro_r = _div0(F.col("tp"), F.col("s"))
    micro_f = _div0(2 * F.col("tp"), F.col("pp") + F.col("s"))
    rows = F.array(
        F.struct(F.lit("weighted").alias("average"), _div0(F.col("wp"), F.col("s")).alias("precision"),
                 _div0(F.col("wr"), F.col("s")).alias("recall"), _div0(F.col("wf"), F.col("s")).alias("f1")),
        F.struct(F.lit("macro").alias("average"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1")),
        F.struct(F.lit("micro").alias("average"), micro_p.alias("precision"), micro_r.alias("recall"),
                 micro_f.alias("f1")),
    )
    return sums.select(*by, F.inline(rows))


def classification_report(confusion: DataFrame, names: DataFrame, by: list[str]) -> DataFrame:
    """Per class (named by ``names``: ``by + (class_id, label)``) plus accuracy, macro and weighted rows."""
    stats = per_class(confusion, by)
    classes = stats.join(names, on=[*by, "class_id"]).select(
        *by, F.col("label").alias("row"), "precision", "recall", "f1", "support", F.col("class_id").alias("_o")
    )
    total = F.sum("support")
    summary = stats.groupBy(*by).agg(
        total.alias("s"),
        F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.sum(F.col("support") * F.col("precision")).alias("wp"),
        F.sum(F.col("support") * F.col("recall")).alias("wr"),
        F.sum(F.col("support") * F.col("f1")).alias("wf"),
    )
    null = F.lit(None).cast("double")
    rows = F.array(
        F.struct(F.lit("accuracy").alias("row"), null.alias("precision"), null.alias("recall"),
                 _div0(F.col("tp"), F.col("s")).alias("f1"), F.col("s").alias("support"), F.lit(10**9).alias("_o")),
        F.struct(F.lit("macro avg").alias("row"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("s").alias("support"), F.lit(10**9 + 1).alias("_o")),
        F.struct(F.lit("weighted avg").alias("row"), _div0(F.col("wp"), F.col("s")).alias("precision"),
                 _div0(F.col("wr"), F.col("s")).alias("recall"), _div0(F.col("wf"), F.col("s")).alias("f1"),
                 F.col("s").alias("support"), F.lit(10**9 + 2).alias("_o")),
    )
    tail = summary.select(*by, F.inline(rows))
    return classes.unionByName(tail).select(*by, "row", "precision", "recall", "f1", F.col("support").cast("long"))


#: Scores by which candidates can be ranked; the binary ones judge class id 1 of two.
BINARY_SCORES = ("f1", "precision", "recall")
SELECTION_SCORES = (
    "accuracy", *BINARY_SCORES, "f1_weighted", "precision_weighted", "recall_weighted", "f1_macro", "f1_micro", "balanced_accuracy", "jaccard_weighted",
)


def selection_scores(confusion: DataFrame, n_classes: DataFrame, by: list[str]) -> DataFrame:
    """``by + (score_name, value, selected)`` for every score of the selection menu.

    ``n_classes`` holds ``by + (n_classes)``; binary scores of class 1 appear
    only for two classes, where 'f1' is the selected score, else 'f1_weighted'.
    """
    stats = per_class(confusion, by)
    agg = stats.groupBy(*by).agg(
        F.sum("support").alias("s"),
        F.sum("tp").alias("tp"),
        F.sum("predicted").alias("pp"),
        F.sum(F.col("support") * F.col("precision")).alias("wp"),
        F.sum(F.col("support") * F.col("recall")).alias("wr"),
        F.sum(F.col("support") * F.col("f1")).alias("wf"),
        F.sum(F.col("support") * F.col("jaccard")).alias("wj"),
        F.avg("f1").alias("mf"),
        F.avg("recall").alias("mr"),
        F.max(F.when(F.col("class_id") == 1, F.col("f1"))).alias("f1_1"),
        F.max(F.when(F.col("class_id") == 1, F.col("precision"))).alias("p_1"),
        F.max(F.when(F.col("class_id") == 1, F.col("recall"))).alias("r_1"),
    ).join(F.broadcast(n_classes), on=by)
    binary = F.col("n_classes") == 2

    def entry(name: str, value: Column, applicable: Column = F.lit(True)) -> Column:
        selected = binary if name == "f1" else (~binary if name == "f1_weighted" else F.lit(False))
        return F.when(applicable, F.struct(F.lit(name).alias("score_name"), value.cast("double").alias("value"), selected.alias("selected")))

    entries = F.array_compact(
        F.array(
            entry("accuracy", _div0(F.col("tp"), F.col("s"))),
            entry("f1", F.col("f1_1"), binary),
            entry("precision", F.col("p_1"), binary),
            entry("recall", F.col("r_1"), binary),
            entry("f1_weighted", _div0(F.col("wf"), F.col("s"))),
            entry("precision_weighted", _div0(F.col("wp"), F.col("s"))),
            entry("recall_weighted", _div0(F.col("wr"), F.col("s"))),
            entry("f1_macro", F.col("mf")),
            entry("f1_micro", _div0(2 * F.col("tp"), F.col("pp") + F.col("s"))),
            entry("balanced_accuracy", F.col("mr")),
            entry("jaccard_weighted", _div0(F.col("wj"), F.col("s"))),
        )
    )
    return agg.select(*by, F.inline(entries))


def ranking_scores(margins: DataFrame, by: list[str]) -> DataFrame:
    """``by + (roc_auc, average_precision)`` from ``by + (margin, positive)`` rows.

    Counts per distinct margin are accumulated from the highest margin down
    by a distributed running total.  AUC counts ties one half; average
    precision sums, over distinct thresholds, the recall gained times the
    precision at that threshold.  Null when a class is absent.  The counts are
    kept, as sorting them and adding them up reads them three times.
    """
    per_margin = materialize(
        margins.groupBy(*by, "margin").agg(F.count_if(F.col("positive")).alias("pos"), F.count_if(~F.col("positive")).alias("neg"))
    )
    cum = running_totals(per_margin, by, [F.col("margin").desc()], ["pos", "neg"])
    totals = per_margin.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    if not by:
        raise ValueError("ranking_scores needs at least one grouping column")
    joined = cum.join(F.broadcast(totals), on=by)
    parts = joined.groupBy(*by).agg(
        F.sum(F.col("pos") * (F.col("N") - F.col("cum_neg") + 0.5 * F.col("neg"))).alias("auc_num"),
        F.sum(F.try_divide(F.col("pos").cast("double") * F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg"))).alias("ap_num"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    valid = (F.col("P") > 0) & (F.col("N") > 0)
    return parts.select(
        *by,
        F.when(valid, F.col("auc_num") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(valid, F.col("ap_num") / F.col("P")).alias("average_precision"),
    )
