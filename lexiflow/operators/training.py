"""Training and model selection over many training splits at once.

Folds overlap, so documents are analyzed and counted once for all of them
(:func:`count_corpus`): each document keeps one array of terms, and each term
holds its document frequency in every training set.  A *split* is one training
set with one choice of analysis, ``min_df`` and IDF.  Vocabulary, IDF, unit
length, chi-squared ranks and class weights follow from the frequencies of the
split's own training set, for training and held-out documents alike.  Every
classifier of every split and candidate becomes one task of a single distributed
solver run (see :mod:`lexiflow.operators.svm`); a candidate's ``k`` becomes a
feature mask.  A classifier that can't be fitted is reported and ends no other.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lexiflow.operators import features as FE
from lexiflow.operators import svm as SVM
from lexiflow.operators.analysis import AnalysisSettings, LanguageResources, count_analyzed
from lexiflow.operators.ranking import row_number_by
from lexiflow.operators.scoring import decide
from lexiflow.session import materialize

#: Classifiers of a split whose scores are summed in the same row.
SUMMED_AT_ONCE = 16
#: Terms with coefficients, over all splits, that are sent to the documents; more meet them in an exchange.
BROADCAST_TERMS = 400_000
#: Best terms of each split that a window finds; more are ranked over partitions.
RANKED_IN_WINDOW = 1_000


@dataclass(frozen=True)
class Candidate:
    """One point of a parameter grid."""

    candidate_id: int
    k: int | None
    min_df: float
    ngram_lo: int
    ngram_hi: int
    stop_words: bool
    use_idf: bool
    c: float
    class_weight: str | None

    def settings(self, stemmed: bool) -> AnalysisSettings:
        return AnalysisSettings(stemmed, self.stop_words, self.ngram_lo, self.ngram_hi)


def load_grid(grid_candidates: DataFrame, grid: str) -> list[Candidate]:
    """The candidates of one grid, in candidate order (a small parameter table)."""
    rows = grid_candidates.filter(F.col("grid") == grid).dropDuplicates(["candidate_id"]).orderBy("candidate_id").collect()
    if not rows:
        raise ValueError(f"grid {grid!r} has no candidates")
    return [
        Candidate(
            int(r["candidate_id"]),
            None if r["k"] is None else int(r["k"]),
            float(r["min_df"]),
            int(r["ngram_lo"]),
            int(r["ngram_hi"]),
            bool(r["stop_words"]),
            bool(r["use_idf"]),
            float(r["c"]),
            r["class_weight"],
        )
        for r in rows
    ]


@dataclass
class TrainingCorpus:
    """Documents with their terms, counted once for all training sets (see :func:`count_corpus`)."""

    documents: DataFrame  # setting, path, label_id, roles (per set: 1 train, 2 test, 0 neither), entries (term, tf, df per set)
    frequencies: DataFrame  # setting, term, df per set
    settings: list[AnalysisSettings]
    stemmed: bool
    sizes: np.ndarray  # training documents per set and class
    held_out: np.ndarray  # held-out documents per set


@dataclass
class SplitPlan:
    """Training splits, their candidates and the classifier scheme."""

    sets: dict[int, int]  # split -> training set of the corpus
    candidates: dict[int, list[Candidate]]  # split -> candidates trained on it
    n_classes: int
    scheme: str = "ovo"  # 'ovo': hinge, one per class pair; 'ovr': squared hinge, one per class

    def classifiers(self) -> list[tuple[int, int]]:
        k = self.n_classes
        if k == 2:
            return [(1, 0)] if self.scheme == "ovo" else [(1, -1)]
        if self.scheme == "ovo":
            return [(a, b) for a in range(k) for b in range(a + 1, k)]
        return [(c, -1) for c in range(k)]

    @property
    def rule(self) -> str:
        if self.n_classes == 2:
            return "sign"
        return "vote" if self.scheme == "ovo" else "max"


@dataclass
class FittedSplits:
    """Outcome of training every task of a plan."""

    tasks: pd.DataFrame  # task, split, candidate_id, class_id, other_id
    coefficients: DataFrame  # task, term, coef (non-zero)
    intercepts: pd.DataFrame  # task, b
    vocab: DataFrame  # split, term, df, use_idf, idf
    rule: str
    failures: dict[int, str]  # task -> why it could not be fitted
    n_terms: dict[int, int]  # split -> size of its vocabulary

    def failure(self, split: int) -> str | None:
        """Why some classifier of a split could not be fitted."""
        return next((self.failures[task] for task in self.tasks.task[self.tasks.split == split] if task in self.failures), None)


def count_corpus(
    docs: DataFrame, membership: DataFrame, n_sets: int, n_classes: int, candidates: list[Candidate], resources: LanguageResources, stemmed: bool = True
) -> TrainingCorpus:
    """Analyze and count ``docs`` (``path``, ``label_id``, ``lang``, ``text``) once for every analysis setting of ``candidates``.

    ``membership`` holds ``set`` (from 0), ``path`` and ``role`` (``train`` or
    ``test``).  The only table with a row per document and term is written once,
    however many sets there are.
    """
    settings = list(dict.fromkeys(candidate.settings(stemmed) for candidate in candidates))
    role = F.when(F.col("role") == "train", 1).otherwise(2)
    roles = membership.groupBy("path").agg(F.array(*[F.coalesce(F.max(F.when(F.col("set") == number, role)), F.lit(0)) for number in range(n_sets)]).alias("roles"))
    members = materialize(docs.select("path", "label_id").join(roles, on="path"))
    counted = None
    for number, setting in enumerate(settings):
        terms = count_analyzed(docs, setting, resources, ["path"]).where("term is not null").select(F.lit(number).alias("setting"), "path", "term", "tf")
        counted = terms if counted is None else counted.unionByName(terms)
    counted = materialize(counted)
    in_set = lambda number, role=1: F.count_if(F.get("roles", F.lit(number)) == role)
    frequencies = counted.join(members.select("path", "roles"), on="path").groupBy("setting", "term").agg(F.array(*map(in_set, range(n_sets))).alias("df"))
    frequencies = materialize(frequencies)
    entries = counted.join(frequencies, on=["setting", "term"]).groupBy("setting", "path").agg(F.collect_list(F.struct("term", "tf", "df")).alias("entries"))
    every = members.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(settings) - 1))).alias("setting"))
    sizes, held_out = np.zeros((n_sets, n_classes)), np.zeros(n_sets)
    held_out_of = [in_set(number, 2) for number in range(n_sets)]
    for row in members.groupBy("label_id").agg(F.array(*map(in_set, range(n_sets))).alias("train"), F.array(*held_out_of).alias("test")).collect():
        sizes[:, row.label_id] = row.train
        held_out += row.test
    return TrainingCorpus(materialize(every.join(entries, on=["setting", "path"], how="left")), frequencies, settings, stemmed, sizes, held_out)


def _split_table(spark: SparkSession, corpus: TrainingCorpus, plan: SplitPlan) -> DataFrame:
    """``split``, ``setting``, ``set``, ``threshold``, ``use_idf`` and ``n_docs`` of every split."""
    rows = []
    for split, (first, *_) in plan.candidates.items():
        number = plan.sets[split]
        n_docs = float(corpus.sizes[number].sum())
        threshold = max(first.min_df if first.min_df >= 1 else first.min_df * n_docs, 1.0)
        rows.append((split, corpus.settings.index(first.settings(corpus.stemmed)), number, threshold, bool(first.use_idf), n_docs))
    return F.broadcast(spark.createDataFrame(rows, "split int, setting int, set int, threshold double, use_idf boolean, n_docs double"))


def _idf(df: Column) -> Column:
    return F.log((1.0 + F.col("n_docs")) / (1.0 + df)) + 1.0


def _weighted(documents: DataFrame, splits: DataFrame, role: int) -> DataFrame:
    """Documents with ``role`` in each split: ``split``, ``path``, ``label_id``, ``norm`` and ``entries`` (``term``, ``weight``).

    Weights are of unit length after division by ``norm``.  ``inline`` computes a column once for each row.
    """
    df = lambda entry: F.get(entry["df"], F.col("set"))
    known = F.filter(F.coalesce("entries", F.array().cast(documents.schema["entries"].dataType)), lambda entry: df(entry) >= F.col("threshold"))
    weight = lambda entry: entry["tf"] * F.when(F.col("use_idf"), _idf(df(entry))).otherwise(1.0)
    entries = F.transform(known, lambda entry: F.struct(entry["term"].alias("term"), weight(entry).alias("weight")))
    members = documents.join(splits, on="setting").where(F.get("roles", F.col("set")) == role)
    vectors = members.select("split", "path", "label_id", F.inline(F.array(F.struct(entries.alias("entries")))))
    norm = F.sqrt(F.aggregate("entries", F.lit(0.0), lambda total, entry: total + entry["weight"] * entry["weight"]))
    return vectors.select("*", F.inline(F.array(F.struct(norm.alias("norm")))))


def _exploded(vectors: DataFrame) -> DataFrame:
    """``split``, ``path``, ``label_id``, ``term`` and unit-length ``weight``."""
    return vectors.select("split", "path", "label_id", "norm", F.inline("entries")).withColumn("weight", F.col("weight") / F.col("norm")).drop("norm")


def _best_ranks(scores: DataFrame, k: int) -> DataFrame:
    """``split``, ``term`` and ``rank`` (from 0) of the ``k`` terms with the highest score, the later term first among equals."""
    order = [F.col("chi2").desc_nulls_last(), F.col("term").desc()]
    if k > RANKED_IN_WINDOW:
        return row_number_by(scores, ["split"], order, "rank").where(F.col("rank") < k).select("split", "term", "rank")
    best = scores.withColumn("place", F.row_number().over(Window.partitionBy("split").orderBy(*order))).where(F.col("place") <= k)
    return F.broadcast(best.select("split", "term", (F.col("place") - 1).alias("rank")))


def fit_plan(spark: SparkSession, corpus: TrainingCorpus, plan: SplitPlan, max_rows: int = SVM.MAX_ROWS) -> FittedSplits:
    """Fit every classifier of every split and candidate in one job.

    Candidates sharing a split must share its analysis setting, ``min_df``
    and ``use_idf``; they may differ in ``k``, ``c`` and ``class_weight``.
    All of them train on every document of the split, whatever its size.
    """
    splits = _split_table(spark, corpus, plan)
    df = F.get("df", F.col("set"))
    vocab = corpus.frequencies.join(splits, on="setting").where(df >= F.col("threshold")).select("split", "term", df.alias("df"), "use_idf", _idf(df).alias("idf"))
    training = _weighted(corpus.documents, splits, 1)
    largest_k = max((cand.k for cands in plan.candidates.values() for cand in cands if cand.k is not None), default=-1)
    if largest_k >= 0:
        weighted = _exploded(training)
        scores = FE.chi2_scores(weighted, training.select("split", "label_id"), ["split"], "label_id")
        ranked = weighted.join(_best_ranks(scores, largest_k), on=["split", "term"], how="left").withColumn("rank", F.coalesce("rank", F.lit(largest_k)))
        vectors = ranked.groupBy("split", "path").agg(F.collect_list(F.struct("term", "weight", "rank")).alias("entries"))
        training = training.select("split", "path", "label_id", F.lit(1.0).alias("norm")).join(vectors, on=["split", "path"], how="left")
        rank = F.coalesce(F.col("entries.rank").cast("array<int>"), F.array().cast("array<int>"))
    else:
        rank = F.transform("entries", lambda _: F.lit(0))
    part = lambda name, kind: F.coalesce(F.col(f"entries.{name}"), F.array().cast(kind))
    rows = training.select(
        "split", F.col("label_id").cast("int").alias("label"), "norm", part("term", "array<string>").alias("terms"),
        part("weight", "array<double>").alias("weights"), rank.alias("ranks"),
    )

    classifiers, task_rows = [], []
    for split, cands in plan.candidates.items():
        sizes = corpus.sizes[plan.sets[split]]
        balanced = sizes.sum() / ((sizes > 0).sum() * np.maximum(sizes, 1))
        for cand in cands:
            weights = tuple(np.where(sizes > 0, balanced, 1.0) if cand.class_weight == "balanced" else np.ones(plan.n_classes))
            for positive, negative in plan.classifiers():
                k = None if cand.k is None or cand.k < 0 else cand.k
                classifiers.append(SVM.Classifier(len(classifiers), split, positive, negative, cand.c, weights, k))
                task_rows.append((len(task_rows), split, cand.candidate_id, positive, negative))
    tasks = pd.DataFrame(task_rows, columns=["task", "split", "candidate_id", "class_id", "other_id"])
    # a split's documents hold as many terms as its vocabulary has documents
    found = {row.split: row for row in vocab.groupBy("split").agg(F.sum("df").alias("entries"), F.count("*").alias("terms")).collect()}
    n_terms = {split: row.terms for split, row in found.items()}
    sizes = {split: (int(corpus.sizes[number].sum()), int(found[split].entries) if split in found else 0) for split, number in plan.sets.items() if corpus.sizes[number].sum()}
    solved = materialize(SVM.fit_classifiers(rows, classifiers, "hinge" if plan.scheme == "ovo" else "squared_hinge", max_rows, sizes=sizes))
    ends = solved.where("term is null").select("task", F.col("coef").alias("b"), "error").collect()
    intercepts = pd.DataFrame([(row.task, row.b) for row in ends if row.error is None], columns=["task", "b"])
    failures = {row.task: row.error for row in ends if row.error is not None}
    return FittedSplits(tasks, solved.where("term is not null").drop("error"), intercepts, vocab, plan.rule, failures, n_terms)


def score_held_out(spark: SparkSession, corpus: TrainingCorpus, plan: SplitPlan, fitted: FittedSplits, role: int = 2) -> DataFrame:
    """``(split, candidate_id, path, scores, label_id)`` for every test document of every split (``role`` 1: training documents).

    Reuses the terms counted for training.  Documents without any known term
    score the intercept.  A candidate that failed in a split gives no rows there.
    """
    failed = set(fitted.tasks[fitted.tasks.task.isin(fitted.failures.keys())][["split", "candidate_id"]].itertuples(index=False, name=None))
    b = fitted.intercepts.set_index("task").b
    names, used = [], Counter()
    for t in fitted.tasks.itertuples():
        if (t.split, t.candidate_id) not in failed:
            bundle, place = divmod(used[t.split], SUMMED_AT_ONCE)
            used[t.split] += 1
            names.append((int(t.task), int(t.split), bundle, place, int(t.candidate_id), int(t.class_id), None if t.other_id < 0 else int(t.other_id), float(b[t.task])))
    names = F.broadcast(spark.createDataFrame(names, "task int, split int, bundle int, place int, candidate_id int, class_id int, other_id int, b double"))
    # a term meets the coefficients of a whole bundle of classifiers in one row
    places = range(min(SUMMED_AT_ONCE, max(used.values(), default=1)))
    of_place = [F.sum(F.when(F.col("place") == place, F.col("coef"))).alias(f"coef_{place}") for place in places]
    coefficients = fitted.coefficients.join(names.select("task", "split", "bundle", "place"), on="task").groupBy("split", "bundle", "term").agg(*of_place)
    if sum(fitted.n_terms.get(split, 0) * -(-count // SUMMED_AT_ONCE) for split, count in used.items()) <= BROADCAST_TERMS:
        coefficients = F.broadcast(coefficients)
    held_out = _weighted(corpus.documents, _split_table(spark, corpus, plan), role)
    dots = F.array(*[F.sum(F.col("weight") * F.col(f"coef_{place}")) for place in places]).alias("dots")
    sums = _exploded(held_out).join(coefficients, on=["split", "term"]).groupBy("split", "path", "bundle").agg(dots)
    scored = held_out.select("split", "path", "label_id").join(names, on="split").join(sums, on=["split", "path", "bundle"], how="left")
    dot = F.get("dots", F.col("place"))
    score = F.struct("class_id", "other_id", (F.coalesce(dot, F.lit(0.0)) + F.col("b")).alias("score"))
    return scored.groupBy("split", "candidate_id", "path").agg(F.array_sort(F.collect_list(score)).alias("scores"), F.first("label_id").alias("label_id"))


def predict_held_out(spark: SparkSession, corpus: TrainingCorpus, plan: SplitPlan, fitted: FittedSplits, role: int = 2) -> DataFrame:
    """``(split, path, candidate_id, prediction, label_id)`` for every test document of every split (``role`` 1: training documents)."""
    return score_held_out(spark, corpus, plan, fitted, role).withColumn("prediction", decide(fitted.rule, F.col("scores")).cast("int")).select(
        "split", "path", "candidate_id", "prediction", "label_id"
    )


def rank_scores(fold_scores: DataFrame, by: list[str]) -> DataFrame:
    """Mean, population deviation and rank of candidate scores; the lowest id among the best wins.

    ``fold_scores`` hold ``by + (candidate_id, fold, score)``.  A candidate with a
    null score in some fold has a null mean, comes last and is never the best.
    """
    whole = F.count("score") == F.count("*")
    summary = fold_scores.groupBy(*by, "candidate_id").agg(
        F.when(whole, F.avg("score")).alias("mean_score"), F.when(whole, F.stddev_pop("score")).alias("std_score")
    )
    w = Window.partitionBy(*by).orderBy(F.col("mean_score").desc_nulls_last()) if by else Window.orderBy(F.col("mean_score").desc_nulls_last())
    ranked = summary.withColumn("rank", F.rank().over(w).cast("int"))
    first = Window.partitionBy(*by).orderBy("rank", "candidate_id") if by else Window.orderBy("rank", "candidate_id")
    return ranked.withColumn("is_best", (F.row_number().over(first) == 1) & F.col("mean_score").isNotNull())
