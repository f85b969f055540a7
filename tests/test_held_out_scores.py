"""Scores of held-out documents do not depend on how many classifiers are summed together."""

from pyspark.sql import functions as F

from lexiflow.operators import training as TR
from lexiflow.operators.analysis import LanguageResources


def _trained(spark):
    words = ["red apple", "green leaf", "blue water"]
    rows = [(f"d{n}", n % 3, "en", f"{words[n % 3]} {words[n % 2]} day") for n in range(12)]
    docs = spark.createDataFrame(rows, "path string, label_id int, lang string, text string")
    role = F.when(F.col("path").isin("d0", "d1", "d2"), "test").otherwise("train").alias("role")
    cands = [TR.Candidate(n, None, 1.0, 1, 1, False, True, cost, None) for n, cost in enumerate((0.1, 1.0))]
    counted = TR.count_corpus(docs, docs.select(F.lit(0).alias("set"), "path", role), 1, 3, cands, LanguageResources(), False)
    plan = TR.SplitPlan({0: 0}, {0: cands}, 3, "ovr")
    return counted, plan, TR.fit_plan(spark, counted, plan)


def test_scores_are_the_same_in_small_bundles(spark, monkeypatch):
    counted, plan, fitted = _trained(spark)
    found = []
    for size in (16, 4):
        monkeypatch.setattr(TR, "SUMMED_AT_ONCE", size)
        scored = TR.score_held_out(spark, counted, plan, fitted).collect()
        found.append({(row.candidate_id, row.path, s.class_id): round(s.score, 9) for row in scored for s in row.scores})
    assert len(found[0]) == 18 and len(set(found[0].values())) > 6 and found[0] == found[1]


def test_few_coefficients_are_sent_to_the_documents(spark, monkeypatch):
    counted, plan, fitted = _trained(spark)
    exchanged = []
    for most in (TR.BROADCAST_TERMS, -1):
        monkeypatch.setattr(TR, "BROADCAST_TERMS", most)
        tree = TR.score_held_out(spark, counted, plan, fitted)._jdf.queryExecution().executedPlan().toString()
        exchanged.append(any("SortMergeJoin" in line and "term#" in line for line in tree.splitlines()))
    assert exchanged == [False, True]


def test_best_terms_have_the_same_ranks_however_many_are_wanted(spark, monkeypatch):
    scores = spark.createDataFrame([(n % 2, f"t{n}", None if n == 8 else float(n // 4)) for n in range(20)], "split int, term string, chi2 double")
    in_window = {tuple(row) for row in TR._best_ranks(scores, 4).collect()}
    monkeypatch.setattr(TR, "RANKED_IN_WINDOW", 0)
    assert len(in_window) == 8 and in_window == {tuple(row) for row in TR._best_ranks(scores, 4).collect()}
