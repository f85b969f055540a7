"""Stemming and stop-word rules on small made-up resource tables."""

from collections import Counter

import pytest

from lexiflow.operators import analysis
from lexiflow.operators.analysis import AnalysisSettings, LanguageResources, analyze, count_analyzed


def _resources(spark):
    stems = spark.createDataFrame(
        [("en", "Running", "run"), ("en", "running", "runn"), ("en", "cats", "cat"), ("en", "thes", "the"),
         ("nl", "katten", "kat")],
        "lang string, token string, stem string",
    )
    stops = spark.createDataFrame([("en", "the"), ("en", "the"), ("en", "don't"), ("en", "cats")], "lang string, word string")
    return LanguageResources(stems, stops)


def _terms(spark, settings, text="The running cats thes katten don't", lang="en"):
    docs = spark.createDataFrame([("p", lang, text)], "path string, lang string, text string")
    return analyze(docs, settings, _resources(spark), keys=["path", "lang"]).collect()[0]["terms"]


def test_stemming_uses_lowest_normalized_stem_and_keeps_stop_words(spark):
    # 'running' has two entries after normalization (run, runn); the lowest wins.
    # 'cats' is a stop word, so it stays unstemmed; 'thes' stems to the stop word 'the'.
    assert _terms(spark, AnalysisSettings(stemmed=True)) == ["the", "run", "cats", "the", "katten", "dont"]


def test_stop_words_removed_after_stemming(spark):
    assert _terms(spark, AnalysisSettings(stemmed=True, stop_words=True)) == ["run", "katten", "dont"]


def test_stop_words_without_stemming_and_bigrams(spark):
    assert _terms(spark, AnalysisSettings(stop_words=True, ngram_lo=1, ngram_hi=2)) == [
        "running", "thes", "katten", "dont", "running thes", "thes katten", "katten dont"]


def test_language_without_resources_is_unchanged(spark):
    assert _terms(spark, AnalysisSettings(stemmed=True), "Running cats", "fr") == ["running", "cats"]


@pytest.mark.parametrize("stop_words", [False, True])
@pytest.mark.parametrize("ngram_hi", [1, 2])
def test_counts_are_those_of_the_analyzed_terms(spark, stop_words, ngram_hi):
    settings = AnalysisSettings(stemmed=True, stop_words=stop_words, ngram_hi=ngram_hi)
    text = "The running cats thes katten running the don't"
    docs = spark.createDataFrame([("p", "en", text), ("empty", "en", "")], "path string, lang string, text string")
    counted = count_analyzed(docs, settings, _resources(spark), ["path"])
    rows = counted.collect()
    assert {row.term: row.tf for row in rows if row.path == "p" and row.term is not None} == Counter(_terms(spark, settings, text))
    assert [row.term for row in rows if row.path == "empty"] == [None]
    assert ("collect_list" in counted._jdf.queryExecution().optimizedPlan().toString()) == (ngram_hi > 1)


def test_tables_are_counted_and_not_the_rules_made_of_them(spark, monkeypatch):
    counted = []
    monkeypatch.setattr(analysis, "is_small", lambda table, most: counted.append(table.columns) or True)
    stems = spark.createDataFrame([("en", "apples", "apple")], "lang string, token string, stem string")
    stops = spark.createDataFrame([("en", "the")], "lang string, word string")
    rules = analysis.LanguageResources(stems, stops).token_rules(analysis.AnalysisSettings(stemmed=True))
    assert counted == [stems.columns, stops.columns] and [tuple(row) for row in rules.collect()] == [("en", "apples", "apple")]
