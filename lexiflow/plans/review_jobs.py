"""Jobs that help people judge labels and models: doubtful labels, reasons for labels, drift, telling features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lexiflow.operators import scoring as S
from lexiflow.operators import training as TR
from lexiflow.operators.analysis import analyze
from lexiflow.operators.features import chi2_p_values, nine_digits
from lexiflow.operators.folds import group_folds
from lexiflow.operators.ranking import row_number_by
from lexiflow.plans.corpus_jobs import corpus_files, labelled, language_resources
from lexiflow.plans.model_jobs import load_model, model_ids, models_and_files
from lexiflow.plans.training_jobs import corpus_for_training
from lexiflow.session import materialize, new_scratch_dir, read_table
from lexiflow.sources import corpus as C
from lexiflow.sources import sheets as SH


def _written(spark: SparkSession, report: DataFrame, out_dir: str) -> DataFrame:
    report.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def label_review(spark: SparkSession, data_dir: str, corpus: str = "reviews", k: int = 3, out_dir: str | None = None) -> DataFrame:
    """Labelled documents that a model trained on the other documents would put into another class.

    Copies of a text share a fold, so no copy helps to judge it.  ``margin`` is
    the suggested class's score less the score of the document's own class.
    """
    docs, names = corpus_for_training(spark, data_dir, corpus)
    folds = materialize(group_folds(docs.select("path", "text"), F.md5(F.encode("text", "UTF-8")), k).select("path", "fold"))
    members = folds.select("path", "fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("set")).select(
        "set", "path", F.when(F.col("fold") == F.col("set"), "test").otherwise("train").alias("role")
    )
    settings = TR.Candidate(0, None, 1.0, 1, 1, False, True, 1.0, "balanced")
    counted = TR.count_corpus(docs, members, k, len(names), [settings], language_resources(spark, data_dir))
    plan = TR.SplitPlan({fold: fold for fold in range(k)}, {fold: [settings] for fold in range(k)}, len(names), "ovr")
    fitted = TR.fit_plan(spark, counted, plan)
    if fitted.failures:
        raise ArithmeticError(f"a fold could not be fitted: {next(iter(fitted.failures.values()))}")
    scored = TR.score_held_out(spark, counted, plan, fitted)
    entry = lambda class_id, score: F.struct((-score).alias("against"), class_id.cast("int").alias("class_id"))
    if len(names) == 2:
        only = F.element_at("scores", 1)["score"]
        options = F.array(entry(F.lit(0), -only), entry(F.lit(1), only))
    else:
        options = F.transform("scores", lambda s: entry(s["class_id"], s["score"]))
    judged = scored.select("path", "label_id", F.col("split").cast("int").alias("fold"), options.alias("options")).select(
        "*", F.array_min("options").alias("best"), F.filter("options", lambda o: o["class_id"] == F.col("label_id"))[0].alias("own")
    )
    label = lambda class_id: F.element_at(F.array(*map(F.lit, names)), class_id + 1)
    listed = judged.where("best.class_id <> label_id").select(
        "path", label(F.col("label_id")).alias("label_name"), label(F.col("best.class_id")).alias("suggested_label"), "fold",
        (F.col("own.against") - F.col("best.against")).alias("margin"),
    )
    return _written(spark, listed, out_dir or new_scratch_dir(spark, "label-review"))


def explain_predictions(spark: SparkSession, data_dir: str, model_id: int | None = None, n: int = 10) -> DataFrame:
    """The ``n`` terms of each incoming document that spoke most for the class a saved model gives it."""
    resources, parts = language_resources(spark, data_dir), []
    for number in model_ids(spark, data_dir, model_id):
        model = load_model(spark, data_dir, number)
        docs = C.read_documents(corpus_files(spark, data_dir), model.corpus).select("path", "text")
        analyzed = materialize(analyze(docs, model.settings, resources, keys=["path"], lang=model.lang))
        known = materialize(S.known_terms(analyzed, model))
        scored = S.score_analyzed(analyzed, known, model)
        labels = model.class_ids().select(F.col("id").alias("class_id"), "label")
        labelled_docs = scored.select("model_id", "path", "class_id").join(F.broadcast(labels), on="class_id").drop("class_id")
        parts.append(S.supporting_terms(known, scored, model, n).join(labelled_docs, on="path"))
    return reduce(DataFrame.unionByName, parts).select("model_id", "path", "label", "rank", "term", "contribution")


def labelling_queue(spark: SparkSession, data_dir: str, model_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """New documents of each saved model's corpus, those first whose label it is least sure of.

    Equal texts are listed once, under their first path.  ``margin`` says how
    clearly the label won: over the runner-up, or over the closest class in a vote.
    """
    models, files = models_and_files(spark, data_dir, model_id)
    docs = C.read_documents(files).select("corpus", "path", "text")
    copies = docs.groupBy("corpus", F.sha2("text", 256)).agg(F.min("path").alias("path"), F.count("*").alias("n_copies")).select("path", "n_copies")
    scored = S.score_with_models(docs.join(copies, on="path"), models, language_resources(spark, data_dir), ["path", "n_copies"])
    ordered = F.sort_array(F.transform("scores", lambda s: s["score"]), asc=False)
    about = lambda s: (s["class_id"] == F.col("class_id")) | (s["other_id"] == F.col("class_id"))
    margins = {
        "sign": F.abs(F.get("scores", F.lit(0))["score"]),
        "max": F.get(ordered, F.lit(0)) - F.get(ordered, F.lit(1)),
        "vote": F.array_min(F.transform(F.filter("scores", about), lambda s: F.abs(s["score"]))),
    }
    rules = spark.createDataFrame([(model.model_id, model.rule) for model in models], "model_id bigint, rule string")
    margin = F.coalesce(*[F.when(F.col("rule") == rule, value) for rule, value in margins.items()])
    labels = reduce(DataFrame.unionByName, [model.class_ids() for model in models]).withColumnRenamed("id", "class_id")
    judged = scored.join(F.broadcast(rules), on="model_id").withColumn("margin", margin).join(F.broadcast(labels), on=["model_id", "class_id"])
    ranked = row_number_by(judged.select("model_id", "path", "label", "margin", "n_copies"), ["model_id"], [nine_digits(F.col("margin")), "path"], "rank")
    queue = ranked.select("model_id", (F.col("rank") + 1).alias("rank"), "path", "label", "margin", "n_copies")
    return _written(spark, queue, out_dir or new_scratch_dir(spark, "labelling-queue"))


def saved_model_drift(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Predicted class shares and known vocabulary of new documents beside those of the labelled corpus."""
    resources = language_resources(spark, data_dir)
    return reduce(DataFrame.unionByName, [_drift(spark, data_dir, number, resources) for number in model_ids(spark, data_dir, model_id)])


def _drift(spark: SparkSession, data_dir: str, model_id: int, resources) -> DataFrame:
    model = load_model(spark, data_dir, model_id)
    old = labelled(spark, data_dir, model.corpus, with_class=False).select("path", F.lit("labelled").alias("root"), "text")
    new = C.read_documents(corpus_files(spark, data_dir), model.corpus).select("path", F.lit("incoming").alias("root"), "text")
    analyzed = analyze(old.unionByName(new), model.settings, resources, keys=["path", "root"], lang=model.lang)
    analyzed = materialize(analyzed.withColumn("n_terms", F.size("terms")))
    known = materialize(S.known_terms(analyzed, model))
    per_doc = S.score_analyzed(analyzed, known, model).join(known.groupBy("path").agg(F.sum("tf").alias("n_known")), on="path", how="left")
    found = per_doc.groupBy("root", "class_id").agg(
        F.count("*").alias("n_docs"), F.count_if(F.col("n_known").isNull()).alias("n_unknown"), F.sum("n_known").alias("known"), F.sum("n_terms").alias("terms")
    )
    cells = model.class_ids().select("model_id", F.explode(F.array(F.lit("labelled"), F.lit("incoming"))).alias("root"), F.col("id").alias("class_id"), "label")
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    return cells.join(found, on=["root", "class_id"], how="left").select(
        "model_id", "root", "class_id", "label", count("n_docs").alias("n_docs"),
        F.try_divide(count("n_docs"), F.sum(count("n_docs")).over(Window.partitionBy("root"))).alias("share"),
        count("n_unknown").alias("n_unknown"), F.try_divide(count("known"), count("terms")).alias("known_share"),
    )


def feature_class_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Derived sheet features ranked by how strongly they separate the classes, with each class's mean.

    Values that are not a number (an index of negative counts) are left out, like nulls.
    """
    rows, _ = SH.parse_sheets(read_table(spark, data_dir, "sheet_lines"))
    derived = SH.derive_features(rows)
    value = lambda name: F.when(~F.isnan(f"`{name}`"), F.col(f"`{name}`"))
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), value(name).alias("value")) for name in SH.feature_columns(derived)])
    sums = derived.select("label_name", F.inline(pairs)).groupBy("feature", "label_name").agg(F.sum("value").alias("o"), F.count("value").alias("n"))
    per_feature = sums.groupBy("feature").agg(
        F.array_sort(F.collect_list(F.struct("label_name", "o", "n"))).alias("classes"),
        F.sum("o").alias("total"), F.sum("n").alias("rows"), F.count_if(F.col("n") > 0).alias("n_classes"),
    )
    expected = lambda c: F.col("total") * c["n"] / F.col("rows")
    used = F.filter("classes", lambda c: c["n"] > 0)
    chi2 = F.aggregate(used, F.lit(0.0), lambda total, c: total + F.try_divide((c["o"] - expected(c)) * (c["o"] - expected(c)), expected(c)))
    means = F.map_from_entries(F.transform("classes", lambda c: F.struct(c["label_name"], F.try_divide(c["o"], c["n"]))))
    scores = per_feature.select("feature", "n_classes", F.when(F.col("n_classes") > 1, chi2).alias("chi2"), means.alias("class_means"))
    tested = chi2_p_values(scores.drop("n_classes"), scores.select("feature", "n_classes"), ["feature"])
    order = Window.orderBy(nine_digits(F.col("chi2")).desc_nulls_last(), "feature")
    report = tested.select(F.row_number().over(order).cast("int").alias("rank"), "feature", "chi2", "p_value", "class_means")
    return _written(spark, report, out_dir or new_scratch_dir(spark, "feature-report"))
