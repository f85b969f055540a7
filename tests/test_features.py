import pytest
from pyspark.sql import functions as F

from lexiflow.functions.text import clean_tokens
from lexiflow.operators import features as FE
from lexiflow.operators.analysis import AnalysisSettings, analyze

DOCS = [("d1", "1", "good good fun"), ("d2", "1", "good film"), ("d3", "0", "bad film"),
        ("d4", "0", "bad bad dull film"), ("d5", "0", "")]


@pytest.fixture(scope="module")
def fixture(spark):
    docs = spark.createDataFrame([(p, l, t, "en") for p, l, t in DOCS], "path string, label_name string, text string, lang string")
    analyzed = analyze(docs, AnalysisSettings(), None, keys=["path", "label_name", "lang"])
    counts = FE.term_counts(analyzed, ["path", "label_name"])
    return docs.select("path", "label_name"), counts


def _scores(fixture, use_idf):
    docs, counts = fixture
    vocab = FE.vocabulary(counts, docs, [], 1)
    scaled = FE.l2_normalize(FE.tfidf(counts, vocab, [], use_idf), ["path"])
    scores = FE.chi2_scores(scaled, docs, [])
    return vocab, scaled, FE.chi2_p_values(scores, FE.number_of_classes(docs), [])


def test_vocabulary_counts_empty_documents(fixture):
    vocab, _, _ = _scores(fixture, True)
    got = {r["term"]: (r["term_id"], r["df"], round(r["idf"], 6)) for r in vocab.collect()}
    assert got == {"bad": (0, 2, 1.693147), "dull": (1, 1, 2.098612), "film": (2, 3, 1.405465),
                   "fun": (3, 1, 2.098612), "good": (4, 2, 1.693147)}


@pytest.mark.parametrize("use_idf,expected,weights", [
    (False, {"bad": 1.015736, "dull": 0.272166, "film": 0.001094, "fun": 0.670820, "good": 2.402301}, (0.447214, 0.894427)),
    (True, {"bad": 1.047353, "dull": 0.331180, "film": 0.000074, "fun": 0.790167, "good": 2.429175}, (0.526778, 0.850003)),
])
def test_chi2_and_weights(fixture, use_idf, expected, weights):
    _, scaled, scored = _scores(fixture, use_idf)
    got = {r["term"]: round(r["chi2"], 6) for r in scored.collect()}
    assert got == expected
    d1 = {r["term"]: round(r["weight"], 6) for r in scaled.filter("path = 'd1'").collect()}
    assert (d1["fun"], d1["good"]) == weights
    norms = scaled.groupBy("path").agg(F.sum(F.col("weight") ** 2).alias("n")).collect()
    assert all(abs(r["n"] - 1) < 1e-12 for r in norms)


def test_p_values(fixture):
    _, _, scored = _scores(fixture, True)
    got = {r["term"]: round(r["p_value"], 6) for r in scored.collect()}
    assert got == {"bad": 0.306117, "dull": 0.564965, "film": 0.993152, "fun": 0.374050, "good": 0.119096}


def test_chi2_survival_closed_forms():
    import math
    assert abs(FE.chi2_survival(1.7, 2) - math.exp(-0.85)) < 1e-15
    assert abs(FE.chi2_survival(1.7, 1) - math.erfc(math.sqrt(0.85))) < 1e-15
    assert FE.chi2_survival(None, 2) is None and FE.chi2_survival(1.0, 0) is None
    assert abs(FE.chi2_survival(4.0, 3) - 0.26146412994911) < 1e-12


def test_select_and_top_terms(fixture):
    _, _, scored = _scores(fixture, True)
    assert {r["term"] for r in FE.select_at_most_k(scored, 2).collect()} == {"good", "bad"}
    assert FE.select_at_most_k(scored, 0).count() == 0
    assert FE.select_at_most_k(scored, 99).count() == 5
    assert FE.select_at_most_k(scored, -1).count() == 5


def test_ties(spark):
    docs = spark.createDataFrame([("1", "0", "a", "en"), ("2", "1", "b", "en")], "path string, label_name string, text string, lang string")
    counts = FE.term_counts(analyze(docs, AnalysisSettings(), None, keys=["path", "label_name", "lang"]), ["path", "label_name"])
    d = docs.select("path", "label_name")
    vocab = FE.vocabulary(counts, d, [], 1)
    scores = FE.chi2_scores(FE.l2_normalize(FE.tfidf(counts, vocab, [], True), ["path"]), d, [])
    scored = FE.chi2_p_values(scores, FE.number_of_classes(d), [])
    assert [r["term"] for r in FE.select_at_most_k(scores, 1).collect()] == ["b"]
    assert [r["term"] for r in FE.top_terms(scored, 1).collect()] == ["a"]
    assert {r["term"] for r in FE.top_terms_with_ties(scored, 1).collect()} == {"a", "b"}


def test_class_term_counts_zero_filled(fixture):
    docs, counts = fixture
    vocab = FE.vocabulary(counts, docs, [], 1)
    out = FE.class_term_counts(counts, vocab, docs.select("label_name").distinct())
    got = {(r["term"], r["label_name"]): r["n"] for r in out.collect()}
    assert got[("bad", "0")] == 3 and got[("bad", "1")] == 0 and got[("film", "0")] == 2 and got[("good", "1")] == 3
    assert len(got) == 10


def test_counting_terms_analyzes_each_text_once(spark):
    docs = spark.createDataFrame([("a", "one two one"), ("b", ""), ("c", None)], "path string, text string")
    counts = FE.term_counts(docs.select("path", clean_tokens(F.col("text")).alias("terms")), ["path"])
    assert {tuple(row) for row in counts.collect()} == {("a", "one", 2), ("a", "two", 1)}
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1
