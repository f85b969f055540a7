"""The analysis chain: raw text to terms under one setting.

Steps, in order: normalize, delete punctuation and digits, split on white
space, optionally replace tokens by their stems (stop words stay unstemmed),
optionally drop stop words, then form n-grams.

Stemming and stop words are lookups in small per-language resource tables.
They run as one broadcast equi-join per token (after a count of the tables) on
the exploded token stream, which is then regrouped per document.  Counting
single words needs no order, so :func:`count_analyzed` does without regrouping.

Normalization is a Python UDF, and Spark does not know the partitioning of
its output.  Tokenized documents are therefore hash-partitioned on the
document key once (one row per document), so the token regroup, per document
term counts and length norms that follow add no shuffle of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from lexiflow.functions.text import clean_tokens, ngrams, normalize_text
from lexiflow.session import BROADCAST_MAX_ROWS, is_small


@dataclass(frozen=True)
class AnalysisSettings:
    """One analysis setting: stemming, stop-word removal and n-gram range."""

    stemmed: bool = False
    stop_words: bool = False
    ngram_lo: int = 1
    ngram_hi: int = 1


class LanguageResources:
    """Stem table ``(lang, token, stem)`` and stop lists ``(lang, word)``.

    The stem table is normalized like document text on both columns; when two
    entries then share a token the stem lowest in code-point order wins.  Stop
    words are used raw and compared exactly.
    """

    def __init__(self, stems: DataFrame | None = None, stop_words: DataFrame | None = None):
        self.stems = stems
        self.stop_words = stop_words

    def _stem_table(self) -> DataFrame:
        return (
            self.stems.select("lang", normalize_text(F.col("token")).alias("token"), normalize_text(F.col("stem")).alias("stem"))
            .groupBy("lang", "token")
            .agg(F.min("stem").alias("stem"))
        )

    def _stop_table(self) -> DataFrame:
        return self.stop_words.select("lang", F.col("word").alias("token")).distinct()

    def token_rules(self, settings: AnalysisSettings) -> DataFrame | None:
        """``(lang, token, out)``: the replacement of each affected token; null ``out`` drops it.

        There are no more rules than rows in the tables, so these are counted to
        choose a broadcast, not the rules themselves.
        """
        rules = self._rules(settings)
        tables = [table for table in (self.stems if settings.stemmed else None, self.stop_words) if table is not None]
        small = rules is not None and all(is_small(table, BROADCAST_MAX_ROWS // len(tables)) for table in tables)
        return F.broadcast(rules) if small else rules

    def _rules(self, settings: AnalysisSettings) -> DataFrame | None:
        if not settings.stemmed and not settings.stop_words:
            return None
        if settings.stop_words and self.stop_words is None:
            raise ValueError("stop-word removal needs a stop_words table")
        if not settings.stemmed:
            return self._stop_table().withColumn("out", F.lit(None).cast("string"))
        if self.stems is None:
            raise ValueError("stemming needs a stems table")
        stems = self._stem_table()
        if self.stop_words is None:
            return stems.select("lang", "token", F.col("stem").alias("out")).filter(F.col("out") != F.col("token"))
        stops = self._stop_table().withColumn("is_stop", F.lit(True))
        rules = stems.join(stops, on=["lang", "token"], how="full_outer").select(
            "lang",
            "token",
            F.when(F.col("is_stop"), F.col("token")).otherwise(F.coalesce("stem", "token")).alias("out"),
        )
        if settings.stop_words:
            dropped = stops.select("lang", F.col("token").alias("out"), F.col("is_stop").alias("out_is_stop"))
            rules = rules.join(dropped, on=["lang", "out"], how="left").select(
                "lang", "token", F.when(F.col("out_is_stop").isNull(), F.col("out")).alias("out")
            )
        return rules.filter(F.col("out").isNull() | (F.col("out") != F.col("token")))


def _with_new_token(exploded: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``_new``: what ``rules`` make of each row's ``_token``; null if they drop it."""
    matched = rules.withColumnRenamed("token", "_token").withColumn("_hit", F.lit(True))
    joined = exploded.join(matched, on=["lang", "_token"], how="left")
    return joined.withColumn("_new", F.when(F.col("_hit"), F.col("out")).otherwise(F.col("_token"))).drop("_hit", "out")


def apply_token_rules(df: DataFrame, tokens: str, keys: list[str], rules: DataFrame | None) -> DataFrame:
    """Rewrite the ``tokens`` array of each row by ``rules``; order and repeats are kept.

    ``keys`` identify a row (they must include ``lang``) and are the only other
    columns returned.
    """
    if rules is None:
        return df.select(*keys, tokens)
    exploded = df.select(*keys, F.posexplode_outer(tokens).alias("_pos", "_token"))
    entry = F.when(F.col("_pos").isNotNull() & F.col("_new").isNotNull(), F.struct(F.col("_pos"), F.col("_new").alias("t")))
    regrouped = _with_new_token(exploded, rules).groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("_entries"))
    return regrouped.select(*keys, F.transform("_entries", lambda e: e["t"]).alias(tokens))


def _tokenized(docs: DataFrame, keys: list[str], lang: str | None, text_col: str, doc_key: str) -> tuple[DataFrame, list[str]]:
    """``keys`` and ``tokens`` of each document, and the keys with ``lang`` among them."""
    if lang is not None:
        docs = docs.withColumn("lang", F.lit(lang))
    if "lang" not in keys:
        keys = [*keys, "lang"]
    return docs.select(*keys, clean_tokens(F.col(text_col)).alias("tokens")).repartition(doc_key), keys


def analyze(
    docs: DataFrame,
    settings: AnalysisSettings = AnalysisSettings(),
    resources: LanguageResources | None = None,
    keys: list[str] | None = None,
    lang: str | None = None,
    text_col: str = "text",
    doc_key: str = "path",
) -> DataFrame:
    """Add ``terms`` (array of n-grams) to ``docs``, keeping only ``keys`` columns.

    ``keys`` default to every column except the text.  ``lang`` overrides each
    document's own ``lang`` (a saved model analyzes in its own language).
    """
    tokenized, keys = _tokenized(docs, keys or [c for c in docs.columns if c != text_col], lang, text_col, doc_key)
    rules = (resources or LanguageResources()).token_rules(settings)
    rewritten = apply_token_rules(tokenized, "tokens", keys, rules)
    return rewritten.select(*keys, ngrams(F.col("tokens"), settings.ngram_lo, settings.ngram_hi).alias("terms"))


def count_analyzed(
    docs: DataFrame,
    settings: AnalysisSettings,
    resources: LanguageResources | None,
    keys: list[str],
    lang: str | None = None,
    text_col: str = "text",
    doc_key: str = "path",
) -> DataFrame:
    """``keys + (term, tf)``: occurrences of each term that :func:`analyze` finds in each document.

    A document without terms has a row with a null term.  Rules for tokens are
    applied to single words where they stand: putting each document's words back
    in order would sort every word of the corpus.
    """
    rules = (resources or LanguageResources()).token_rules(settings)
    if rules is None or settings.ngram_hi > 1:
        terms = analyze(docs, settings, resources, keys, lang, text_col, doc_key).select(*keys, F.explode_outer("terms").alias("term"))
    else:
        tokenized, with_lang = _tokenized(docs, keys, lang, text_col, doc_key)
        terms = _with_new_token(tokenized.select(*with_lang, F.explode_outer("tokens").alias("_token")), rules).select(*keys, F.col("_new").alias("term"))
    return terms.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))
