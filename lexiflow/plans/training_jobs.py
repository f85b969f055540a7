"""Training jobs: single fits, grid search, nested cross-validation and saved fold models."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.evaluation import Evaluator
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lexiflow.operators import metrics as M
from lexiflow.operators import training as TR
from lexiflow.operators.analysis import AnalysisSettings
from lexiflow.operators.folds import author_group, class_index, group_folds, stratified_folds
from lexiflow.plans.corpus_jobs import labelled, language_resources
from lexiflow.plans.feature_jobs import REPORT_SETTINGS, keyword_table, per_development_set, training_terms
from lexiflow.session import materialize, new_scratch_dir, read_table


def corpus_for_training(spark: SparkSession, data_dir: str, corpus: str) -> tuple[DataFrame, list[str]]:
    """Labelled documents with class ids (name order) and the class names."""
    docs = labelled(spark, data_dir, corpus).select("path", "label_name", "lang", "text")
    classes = class_index(docs.select("label_name")).orderBy("class_id").collect()
    if len(classes) < 2:
        raise ValueError(f"corpus {corpus!r} has fewer than two classes")
    ids = docs.sparkSession.createDataFrame([(r["label_name"], int(r["class_id"])) for r in classes], "label_name string, label_id int")
    return materialize(docs.join(F.broadcast(ids), on="label_name")), [r["label_name"] for r in classes]


def _everything(docs: DataFrame, number: int = 0) -> DataFrame:
    """All documents as one training set."""
    return docs.select(F.lit(number).alias("set"), "path", F.lit("train").alias("role"))


def _fit_single(
    spark, data_dir, corpus, c, class_weight, use_idf, settings, scheme
) -> tuple[TR.FittedSplits, list[str]]:
    docs, names = corpus_for_training(spark, data_dir, corpus)
    cand = TR.Candidate(0, None, 1.0, settings.ngram_lo, settings.ngram_hi, settings.stop_words, use_idf, c, class_weight)
    counted = TR.count_corpus(docs, _everything(docs), 1, len(names), [cand], language_resources(spark, data_dir), settings.stemmed)
    fitted = TR.fit_plan(spark, counted, TR.SplitPlan({0: 0}, {0: [cand]}, len(names), scheme))
    if failure := fitted.failure(0):
        raise ArithmeticError(f"corpus {corpus!r} could not be fitted: {failure}")
    return fitted, names


def _with_every_classifier(vocab: DataFrame, tasks) -> DataFrame:
    """One row per term and classifier (``task``, ``class_id``, ``other_id``)."""
    classifiers = [
        F.struct(*[F.lit(int(value)).alias(name) for name, value in zip(("task", "class_id", "other_id"), row)])
        for row in tasks[["task", "class_id", "other_id"]].itertuples(index=False)
    ]
    return vocab.select("*", F.inline(F.array(*classifiers)))


def _coefficient_table(spark: SparkSession, fitted: TR.FittedSplits) -> DataFrame:
    """``(class_id, other_id, term, coef)`` for every vocabulary term of every classifier, zeros included."""
    vocab = fitted.vocab.select("term").distinct()
    grid = _with_every_classifier(vocab, fitted.tasks)
    joined = grid.join(fitted.coefficients, on=["task", "term"], how="left")
    return joined.select(
        F.col("class_id").cast("int"),
        F.when(F.col("other_id") >= 0, F.col("other_id")).cast("int").alias("other_id"),
        "term",
        F.coalesce("coef", F.lit(0.0)).alias("coef"),
    )


def train_svm(
    spark: SparkSession, data_dir: str, corpus: str = "reviews", c: float = 1.0, class_weight: str | None = None,
    use_idf: bool = True, settings: AnalysisSettings = AnalysisSettings(),
) -> DataFrame:
    """Hinge-loss linear SVM of a two-class corpus: one coefficient per vocabulary term."""
    fitted, names = _fit_single(spark, data_dir, corpus, c, class_weight, use_idf, settings, "ovo")
    if len(names) != 2:
        raise ValueError(f"train_svm needs two classes, corpus {corpus!r} has {len(names)}")
    return _coefficient_table(spark, fitted).select("term", "coef")


def train_svm_multiclass(
    spark: SparkSession, data_dir: str, corpus: str = "forum", c: float = 1.0, class_weight: str | None = None,
    use_idf: bool = True, settings: AnalysisSettings = AnalysisSettings(),
) -> DataFrame:
    """One hinge-loss classifier per class pair (class_id < other_id), decided by vote."""
    fitted, _ = _fit_single(spark, data_dir, corpus, c, class_weight, use_idf, settings, "ovo")
    return _coefficient_table(spark, fitted).select("class_id", "other_id", "term", "coef")


def train_svm_ovr(
    spark: SparkSession, data_dir: str, corpus: str = "forum", c: float = 1.0, class_weight: str | None = None,
    use_idf: bool = True, settings: AnalysisSettings = AnalysisSettings(),
) -> DataFrame:
    """One-vs-rest squared-hinge classifiers with penalized intercept (null-term rows hold b)."""
    fitted, _ = _fit_single(spark, data_dir, corpus, c, class_weight, use_idf, settings, "ovr")
    coefs = _coefficient_table(spark, fitted).select("class_id", "term", "coef")
    tasks = fitted.tasks.merge(fitted.intercepts, on="task")
    bias = spark.createDataFrame([(int(r.class_id), None, float(r.b)) for r in tasks.itertuples()], "class_id int, term string, coef double")
    return coefs.unionByName(bias)


# --- nested cross-validation ----------------------------------------------------


@dataclass
class NestedResult:
    """Everything a nested search produces, as DataFrames and small tables."""

    inner_scores: DataFrame  # outer_fold, inner_fold, candidate_id, score (null where the candidate could not be fitted)
    ranking: DataFrame  # outer_fold, candidate_id, mean_score, std_score, rank, is_best
    outer_predictions: DataFrame  # outer_fold, path, label_id, prediction
    best: dict[int, TR.Candidate]
    refit: TR.FittedSplits | None  # its splits are the outer folds
    failures: dict[int, str]  # outer fold -> why it has no model
    class_names: list[str]
    score_name: str
    stemmed: bool


def _plan(sets: list[int], cands: list[TR.Candidate], n_classes: int, scheme: str) -> TR.SplitPlan:
    """All candidates on every training set: one split for each set and choice of terms and weights."""
    by_weights: dict[tuple, list[TR.Candidate]] = {}
    for c in cands:
        by_weights.setdefault((c.ngram_lo, c.ngram_hi, c.stop_words, c.min_df, c.use_idf), []).append(c)
    pairs = dict(enumerate((number, alike) for number in sets for alike in by_weights.values()))
    return TR.SplitPlan({split: number for split, (number, _) in pairs.items()}, {split: alike for split, (_, alike) in pairs.items()}, n_classes, scheme)


def fold_roles(folded: DataFrame, k: int, first_set: Column, by: list[str] | None = None) -> DataFrame:
    """``set``, ``path`` and ``role`` for k training sets: each fold is held out of one."""
    rows = folded.select(*(by or []), "path", "fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("held_out"))
    role = F.when(F.col("fold") == F.col("held_out"), "test").otherwise("train").alias("role")
    return rows.select((first_set + F.col("held_out")).cast("int").alias("set"), "path", role)


def _folded(docs: DataFrame, k: int, seed: str, folds: str, by: list[str] | None = None) -> DataFrame:
    """``docs`` with ``fold``: ``stratified`` keeps each class's share, ``group`` keeps an author's documents together."""
    if folds == "stratified":
        return stratified_folds(docs, k=k, seed=seed, by=by)
    if folds != "group":
        raise ValueError(f"unknown kind of folds {folds!r}")
    author = author_group(F.substring_index("path", "/", -1))
    if not by:
        return group_folds(docs, author, k)
    parts = [group_folds(docs.where(F.col(by[0]) == row[0]), author, k) for row in docs.select(*by).distinct().collect()]
    return reduce(DataFrame.unionByName, parts)


def _known_score(name: str | None, n_classes: int) -> str:
    """``name``, or the usual score for so many classes."""
    name = name or ("f1" if n_classes == 2 else "f1_weighted")
    if name not in M.SELECTION_SCORES or n_classes != 2 and name in M.BINARY_SCORES:
        raise ValueError(f"unknown score {name!r} for {n_classes} classes")
    return name


def _scores(pred: DataFrame, by: list[str], n_classes: int, score_name: str | None = None) -> tuple[DataFrame, str]:
    """``by + (score)`` under one score of the selection menu, and the score's name."""
    classes = pred.select(*by).distinct().withColumn("class_id", F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1))))
    conf = M.confusion_matrix(pred, classes, by)
    n = pred.select(*by).distinct().withColumn("n_classes", F.lit(n_classes))
    name = _known_score(score_name, n_classes)
    sel = M.selection_scores(conf, n, by).filter(F.col("score_name") == name)
    return sel.select(*by, F.col("value").alias("score")), name


def _held_out_scores(
    spark: SparkSession, counted: TR.TrainingCorpus, plan: TR.SplitPlan, fitted: TR.FittedSplits, score_name: str | None
) -> tuple[DataFrame, str]:
    """``set``, ``candidate_id`` and ``score`` of every candidate on every set's held-out documents, and the score's name.

    Sets without held-out documents (more folds than authors) are left out.
    """
    used = {split: cands for split, cands in plan.candidates.items() if counted.held_out[plan.sets[split]]}
    sets = spark.createDataFrame([(split, plan.sets[split], c.candidate_id) for split, cands in used.items() for c in cands], "split int, set int, candidate_id int")
    pred = TR.predict_held_out(spark, counted, plan, fitted).join(F.broadcast(sets.select("split", "set").distinct()), on="split")
    scores, name = _scores(pred, ["set", "candidate_id"], plan.n_classes, score_name)
    return sets.drop("split").join(scores, on=["set", "candidate_id"], how="left"), name


def nested_search(
    spark: SparkSession, data_dir: str, corpus: str, grid: str, k_outer: int = 3, k_inner: int = 3,
    seed: str = "0", scheme: str = "ovo", stemmed: bool = True, score_name: str | None = None, folds: str = "stratified",
) -> NestedResult:
    """Grid search inside each outer fold, then refit the best and predict the held-out fold.

    The corpus is analyzed and counted once for all folds.  A candidate that
    can't be fitted in an inner fold is not chosen; an outer fold without a model
    is named in ``failures`` and leaves the others as they are.
    """
    docs, names = corpus_for_training(spark, data_dir, corpus)
    cands = TR.load_grid(read_table(spark, data_dir, "grid_candidates"), grid)
    outer = materialize(_folded(docs.select("path", "label_name"), k_outer, seed, folds).select("path", "label_name", "fold"))
    dev = outer.withColumn("outer", F.explode(F.sequence(F.lit(0), F.lit(k_outer - 1)))).where("outer <> fold").drop("fold")
    inner = _folded(dev, k_inner, seed, folds, by=["outer"])
    members = fold_roles(outer, k_outer, F.lit(0)).unionByName(fold_roles(inner, k_inner, k_outer + F.col("outer") * k_inner, ["outer"]))
    n_sets = k_outer * (1 + k_inner)
    counted = TR.count_corpus(docs, members, n_sets, len(names), cands, language_resources(spark, data_dir), stemmed)

    plan = _plan(list(range(k_outer, n_sets)), cands, len(names), scheme)
    scores, score_name = _held_out_scores(spark, counted, plan, TR.fit_plan(spark, counted, plan), score_name)
    place = F.col("set") - k_outer
    inner_scores = materialize(
        scores.select(F.floor(place / k_inner).cast("int").alias("outer_fold"), (place % k_inner).cast("int").alias("inner_fold"), "candidate_id", "score")
    )
    ranking = TR.rank_scores(inner_scores.withColumnRenamed("inner_fold", "fold"), ["outer_fold"])
    by_id = {c.candidate_id: c for c in cands}
    best = {row.outer_fold: by_id[row.candidate_id] for row in ranking.where("is_best").select("outer_fold", "candidate_id").collect()}
    failures = {fold: "no candidate could be fitted" for fold in range(k_outer) if fold not in best}

    refit = None
    predictions = spark.createDataFrame([], "outer_fold int, path string, label_id int, prediction int")
    if best:
        refit_plan = TR.SplitPlan({fold: fold for fold in best}, {fold: [c] for fold, c in best.items()}, len(names), scheme)
        refit = TR.fit_plan(spark, counted, refit_plan)
        failures |= {fold: failure for fold in best if (failure := refit.failure(fold))}
        predictions = TR.predict_held_out(spark, counted, refit_plan, refit).select(F.col("split").alias("outer_fold"), "path", "label_id", "prediction")
    return NestedResult(inner_scores, ranking, materialize(predictions), best, refit, failures, names, score_name, stemmed)


def _outer_summary(result: NestedResult, report_scores: tuple[str, ...] = ("accuracy",)) -> DataFrame:
    """One row per outer fold, then mean and deviation over the folds that have a model."""
    pred = result.outer_predictions
    spark, n = pred.sparkSession, len(result.class_names)
    rows = [(fold, c.candidate_id if (c := result.best.get(fold)) else None, result.failures.get(fold, "fitted")) for fold in sorted({*result.best, *result.failures})]
    folds = spark.createDataFrame(rows, "outer_fold int, candidate_id int, status string")
    inner = result.ranking.filter("is_best").select("outer_fold", F.col("mean_score").alias("inner_mean_score"))
    folds = folds.join(F.broadcast(inner), on="outer_fold", how="left")
    columns = {"test_score": result.score_name} | {name: name for name in report_scores}
    for column, name in columns.items():
        scores, _ = _scores(pred, ["outer_fold"], n, name)
        folds = folds.join(F.broadcast(scores.withColumnRenamed("score", column)), on="outer_fold", how="left")
    folds = materialize(folds.select("outer_fold", F.lit("fold").alias("stat"), "candidate_id", "inner_mean_score", *columns, "status"))
    stats = [folds.agg(*[of(name).alias(name) for name in columns]).withColumn("stat", F.lit(stat)) for stat, of in (("mean", F.avg), ("std", F.stddev_pop))]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [folds, *stats]).withColumn("score_name", F.lit(result.score_name))


def nested_cv(
    spark: SparkSession, data_dir: str, corpus: str = "reviews", grid: str = "small", k: int = 3, seed: str = "0",
    scheme: str = "ovo", stemmed: bool = True, score_name: str | None = None, folds: str = "stratified", report_scores: tuple[str, ...] = ("accuracy",),
) -> DataFrame:
    """Held-out score of the best inner candidate in every outer fold, with mean and deviation.

    ``folds`` is ``stratified`` or ``group`` (an author's documents stay
    together).  ``report_scores`` of the selection menu are reported beside the
    selection score.  ``status`` says why a fold has no model; it has null scores.
    """
    return _outer_summary(nested_search(spark, data_dir, corpus, grid, k, k, seed, scheme, stemmed, score_name, folds), report_scores)


def grid_search(
    spark: SparkSession, data_dir: str, corpus: str = "reviews", grid: str = "small", k: int = 3, seed: str = "0",
    scheme: str = "ovo", stemmed: bool = True, score_name: str | None = None, out_dir: str | None = None, model_id: int = 1, folds: str = "stratified",
) -> DataFrame:
    """Rank every grid candidate on folds of the labelled corpus, and refit the best on all of it.

    ``score_name`` is one of the selection menu (default: ``f1`` for two
    classes, else ``f1_weighted``).  The refitted model is saved as model tables
    in ``out_dir``.  A candidate that can't be fitted in some fold has null scores
    and comes last.
    """
    docs, names = corpus_for_training(spark, data_dir, corpus)
    cands = TR.load_grid(read_table(spark, data_dir, "grid_candidates"), grid)
    folded = _folded(docs.select("path", "label_name"), k, seed, folds)
    members = fold_roles(folded, k, F.lit(0)).unionByName(_everything(docs, k))
    counted = TR.count_corpus(docs, members, k + 1, len(names), cands, language_resources(spark, data_dir), stemmed)
    plan = _plan(list(range(k)), cands, len(names), scheme)
    scores, name = _held_out_scores(spark, counted, plan, TR.fit_plan(spark, counted, plan), score_name)
    ranked = materialize(TR.rank_scores(scores.withColumnRenamed("set", "fold"), []))
    winner = ranked.where("is_best").first()
    if winner is None:
        raise ArithmeticError(f"no candidate of grid {grid!r} could be fitted on corpus {corpus!r}")
    best = next(c for c in cands if c.candidate_id == winner.candidate_id)
    refit = TR.fit_plan(spark, counted, TR.SplitPlan({0: k}, {0: [best]}, len(names), scheme))
    if failure := refit.failure(0):
        raise ArithmeticError(f"the best candidate could not be fitted on all of corpus {corpus!r}: {failure}")
    tables = model_tables_of(spark, refit, 0, model_id, corpus, _corpus_lang(spark, data_dir, corpus), best, stemmed, names)
    _write_model(out_dir or new_scratch_dir(spark, "best-model"), tables)
    params = spark.createDataFrame(
        [(c.candidate_id, c.k, c.min_df, c.ngram_lo, c.ngram_hi, c.stop_words, c.use_idf, c.c, c.class_weight) for c in cands],
        "candidate_id int, k int, min_df double, ngram_lo int, ngram_hi int, stop_words boolean, use_idf boolean, c double, class_weight string",
    )
    return ranked.join(params, on="candidate_id").withColumn("score_name", F.lit(name))


def rank_candidates(spark: SparkSession, data_dir: str, grid: str = "full", k: int = 3) -> DataFrame:
    """Mean, deviation, rank and winner of stand-in fold scores for every candidate of a grid.

    The stand-in score of candidate c on fold f is ((37 c + 11 f) mod 101) / 100,
    a deterministic fixture for the ranking rule itself.
    """
    cands = read_table(spark, data_dir, "grid_candidates").filter(F.col("grid") == grid).select("candidate_id").distinct()
    scores = cands.select("candidate_id", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold")).withColumn(
        "score", F.pmod(F.col("candidate_id") * 37 + F.col("fold") * 11, F.lit(101)) / F.lit(100.0)
    )
    return TR.rank_scores(scores, []).select("candidate_id", "mean_score", "std_score", "rank", "is_best")


# --- whole jobs -------------------------------------------------------------------


def model_tables_of(spark: SparkSession, fitted: TR.FittedSplits, split: int, model_id: int, corpus: str, lang: str,
                    cand: TR.Candidate, stemmed: bool, class_names: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Saved-model tables (settings, weights, class names) of the classifiers trained on one split."""
    tasks = fitted.tasks[fitted.tasks.split == split]
    vocab = fitted.vocab.filter(F.col("split") == split).select("term", F.when(F.col("use_idf"), F.col("idf")).alias("idf"))
    grid = _with_every_classifier(vocab, tasks)
    weights = grid.join(fitted.coefficients, on=["task", "term"], how="left").select(
        F.lit(model_id).cast("long").alias("model_id"), F.col("class_id").cast("int"),
        F.when(F.col("other_id") >= 0, F.col("other_id")).when(F.lit(fitted.rule == "sign"), F.lit(0)).cast("int").alias("other_id"),
        "term", "idf", F.coalesce("coef", F.lit(0.0)).alias("coef"),
    )
    b = fitted.intercepts.set_index("task").b
    icpt = spark.createDataFrame(
        [(model_id, int(r.class_id), (int(r.other_id) if r.other_id >= 0 else (0 if fitted.rule == "sign" else None)), None, None, float(b[r.task]))
         for r in tasks.itertuples()],
        "model_id long, class_id int, other_id int, term string, idf double, coef double",
    )
    settings = spark.createDataFrame(
        [(model_id, corpus, lang, cand.ngram_lo, cand.ngram_hi, stemmed, cand.stop_words, cand.use_idf, fitted.rule)],
        "model_id long, corpus string, lang string, ngram_lo int, ngram_hi int, stemmed boolean, stop_words boolean, use_idf boolean, rule string",
    ).withColumn("trained_at", F.current_timestamp())
    classes = spark.createDataFrame([(model_id, i, n) for i, n in enumerate(class_names)], "model_id long, class_id int, class_name string")
    return settings, weights.unionByName(icpt), classes


def _write_model(out_dir: str, tables: tuple[DataFrame, DataFrame, DataFrame]) -> None:
    for name, table in zip(("models", "model_weights", "model_classes"), tables):
        table.write.mode("errorifexists").parquet(os.path.join(out_dir, name))


def _corpus_lang(spark: SparkSession, data_dir: str, corpus: str) -> str:
    """The language of most documents of a corpus; the first in name order among equals."""
    row = labelled(spark, data_dir, corpus).groupBy("lang").count().orderBy(F.desc("count"), "lang").first()
    return row["lang"] if row else "en"


def final_model_fit(spark: SparkSession, data_dir: str, corpus: str = "reviews", grid: str = "small", k: int = 3,
                    seed: str = "0", out_dir: str | None = None, model_id: int = 1) -> DataFrame:
    """Pick the best candidate on all labelled documents and return the weights of its saved refit."""
    out_dir = out_dir or new_scratch_dir(spark, "final-model")
    grid_search(spark, data_dir, corpus, grid, k, seed, out_dir=out_dir, model_id=model_id)
    return spark.read.parquet(os.path.join(out_dir, "model_weights"))


def write_experiment(spark: SparkSession, data_dir: str, corpus: str = "reviews", grid: str = "small", k: int = 3,
                     seed: str = "0", out_dir: str | None = None, result: NestedResult | None = None, **search) -> DataFrame:
    """Write per outer fold: grid, best parameters, inner scores, report, keywords and confusion.

    ``search`` holds further settings of :func:`nested_search`: scheme, stemming, score and kind of folds.
    """
    result = result or nested_search(spark, data_dir, corpus, grid, k, k, seed, **search)
    out_dir = out_dir or new_scratch_dir(spark, "experiment")
    cands = TR.load_grid(read_table(spark, data_dir, "grid_candidates"), grid)
    grid_rows = [(o, c.candidate_id, c.k, c.min_df, c.ngram_lo, c.ngram_hi, c.stop_words, c.use_idf, c.c, c.class_weight)
                 for o in result.best for c in cands]
    schema = "outer_fold int, candidate_id int, k int, min_df double, ngram_lo int, ngram_hi int, stop_words boolean, use_idf boolean, c double, class_weight string"
    grid_df = spark.createDataFrame(grid_rows, schema)
    best_df = grid_df.join(spark.createDataFrame([(o, c.candidate_id) for o, c in result.best.items()], "outer_fold int, candidate_id int"),
                           on=["outer_fold", "candidate_id"])
    pred = result.outer_predictions
    n = len(result.class_names)
    classes = pred.select("outer_fold").distinct().withColumn("class_id", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    conf = M.confusion_matrix(pred, classes, ["outer_fold"])
    names = classes.withColumn("label", F.element_at(F.array(*[F.lit(x) for x in result.class_names]), F.col("class_id") + 1))
    report = M.classification_report(conf, names, ["outer_fold"])
    dev_terms = per_development_set(training_terms(spark, data_dir, corpus, REPORT_SETTINGS), k, seed)
    keywords = keyword_table(dev_terms, 50, 1, False).withColumnRenamed("fold", "outer_fold")
    outputs = {
        "grid": grid_df, "best": best_df, "scores": result.ranking, "inner_scores": result.inner_scores,
        "report": report, "keywords": keywords, "confusion": conf,
    }
    for name, df in outputs.items():
        df.write.mode("errorifexists").partitionBy("outer_fold").parquet(os.path.join(out_dir, name))
    return spark.read.parquet(os.path.join(out_dir, "scores"))


def train_and_evaluate(spark: SparkSession, data_dir: str, corpus: str = "reviews", grid: str = "live", k: int = 3,
                       seed: str = "0", out_dir: str | None = None, report_scores: tuple[str, ...] = ("accuracy",), **search) -> DataFrame:
    """The whole training job: nested search, held-out evaluation, reports and one saved model per outer fold.

    ``search`` holds further settings of :func:`nested_search`: scheme, stemming, score and kind of folds.
    """
    result = nested_search(spark, data_dir, corpus, grid, k, k, seed, **search)
    out_dir = out_dir or new_scratch_dir(spark, "training")
    write_experiment(spark, data_dir, corpus, grid, k, seed, os.path.join(out_dir, "experiment"), result)
    lang = _corpus_lang(spark, data_dir, corpus)
    for outer, best in result.best.items():
        if outer not in result.failures:
            tables = model_tables_of(spark, result.refit, outer, outer + 1, corpus, lang, best, result.stemmed, result.class_names)
            _write_model(os.path.join(out_dir, "models", f"outer_fold={outer}"), tables)
    return _outer_summary(result, report_scores)


# --- reference SQL ---------------------------------------------------------------

RANK_CANDIDATES_SQL = """
WITH scores AS (
  SELECT candidate_id, ((candidate_id * 37 + f * 11) % 101) / 100.0 AS score
  FROM (SELECT DISTINCT candidate_id FROM grid_candidates WHERE grid = 'full'), range(3) t(f)
), summary AS (
  SELECT candidate_id, avg(score) AS mean_score, stddev_pop(score) AS std_score FROM scores GROUP BY candidate_id
), ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY mean_score DESC) AS INTEGER) AS rank FROM summary
)
SELECT candidate_id, mean_score, std_score, rank,
       row_number() OVER (ORDER BY rank, candidate_id) = 1 AS is_best
FROM ranked
"""


# --- model selection with caller-supplied stages ----------------------------------

# A classifier reads its documents in each of thousands of short steps, so they lie in few partitions;
# the sums of up to four are added in a single stage.
FEWEST_PARTS, PART_BYTES = 4, 16_000_000


def selection_score(pred: DataFrame, n_classes: int, name: str | None = None) -> float | None:
    """One score of the selection menu over all rows of ``label_id`` and ``prediction``; null without rows.

    The rows are computed once; the score follows from their confusion matrix in a single partition.
    """
    name, ids = _known_score(name, n_classes), range(n_classes)
    cells = {(row.label_id, row.prediction): row.n for row in pred.groupBy("label_id", "prediction").agg(F.count("*").alias("n")).collect()}
    if not cells:
        return None
    table = [(0, n_classes, label, guess, cells.get((label, guess), 0)) for label in ids for guess in ids]
    conf = pred.sparkSession.createDataFrame(table, "fold int, n_classes int, label_id int, prediction int, n bigint").coalesce(1)
    scores = M.selection_scores(conf.drop("n_classes"), conf.select("fold", "n_classes").limit(1), ["fold"])
    return scores.where(F.col("score_name") == name).first().value


class SelectionScore(Evaluator):
    """Any score of the selection menu as an evaluator of ``label`` and ``prediction`` columns."""

    def __init__(self, name: str, n_classes: int) -> None:
        super().__init__()
        self.name, self.n_classes = _known_score(name, n_classes), n_classes

    def _evaluate(self, dataset: DataFrame) -> float:
        pred = dataset.select(F.col("label").cast("int").alias("label_id"), F.col("prediction").cast("int").alias("prediction"))
        return selection_score(pred, self.n_classes, self.name) or 0.0


def default_stages():
    """Built-in stages over ``text``: lower-case word tokens, counts, IDF, a linear SVM."""
    from pyspark.ml.classification import LinearSVC
    from pyspark.ml.feature import IDF, CountVectorizer, RegexTokenizer

    return [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"(?U)[^\p{L}\p{Nd}]+", toLowercase=True),
        CountVectorizer(inputCol="tokens", outputCol="counts", vocabSize=2**31 - 1),
        IDF(inputCol="counts", outputCol="features"),
        LinearSVC(featuresCol="features", labelCol="label", standardization=False, maxIter=1000),
    ]


def custom_model_selection(
    spark: SparkSession, data_dir: str, corpus: str = "reviews", stages=None, param_maps=None,
    score_name: str | None = None, grid: str = "small", k: int = 3, seed: str = "0",
) -> DataFrame:
    """Select among a caller's pipeline settings by stratified k-fold cross-validation.

    ``stages`` are ``pyspark.ml`` stages reading ``text`` and ``label``;
    ``param_maps`` a list of parameter maps (default, for the built-in stages: the
    grid's costs, as regularization ``1 / (C * N)``, with its ``min_df``).  ``score_name`` is one
    of the selection menu (default ``f1`` for two classes, else
    ``f1_weighted``).  Returns one row per parameter map with its mean fold
    score and the flag of the chosen one.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.tuning import CrossValidator

    docs, names = corpus_for_training(spark, data_dir, corpus)
    folds = stratified_folds(docs.select("path", "label_name"), k=k, seed=seed).select("path", "fold")
    data = materialize(docs.join(folds, on="path").select("text", F.col("label_id").cast("double").alias("label"), F.col("fold").cast("int")))
    n, size = data.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    data = data.coalesce(max(FEWEST_PARTS, size // PART_BYTES))
    if stages is not None and param_maps is None:
        raise ValueError("own stages need param_maps")
    stages = stages or default_stages()
    if param_maps is None:
        settings = sorted({(c.min_df, c.c) for c in TR.load_grid(read_table(spark, data_dir, "grid_candidates"), grid)})
        param_maps = [{stages[1].minDF: min_df, stages[-1].regParam: 1.0 / (c * n)} for min_df, c in settings]
    score_name = score_name or ("f1" if len(names) == 2 else "f1_weighted")
    evaluator = SelectionScore(score_name, len(names))
    cv = CrossValidator(estimator=Pipeline(stages=stages), estimatorParamMaps=param_maps, evaluator=evaluator,
                        foldCol="fold", numFolds=k, parallelism=2, seed=0)
    model = cv.fit(data)
    best = max(range(len(model.avgMetrics)), key=lambda i: (model.avgMetrics[i], -i))
    rows = [
        (i, ", ".join(f"{p.name}={v}" for p, v in pm.items()), float(model.avgMetrics[i]), float(model.stdMetrics[i]) if model.stdMetrics else None, i == best, score_name)
        for i, pm in enumerate(param_maps)
    ]
    return spark.createDataFrame(rows, "candidate int, params string, mean_score double, std_score double, is_best boolean, score_name string")
