"""Document profiles: readability, sentences and tokens, part-of-speech tags.

Readability is one projection of higher-order functions per document plus a
broadcast anti-join against the easy-word list for difficult words.  Lexicon
tagging is two broadcast equi-joins on the exploded tokens.  The weighted
(perceptron) tagger is sequential within a sentence, each tag feeding the
next token's features, so it runs as an Arrow-batched pandas UDF per
sentence with the weight and lexicon tables shipped once per executor as
sorted arrays.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, StringType

from lexiflow.functions import readability as R
from lexiflow.session import broadcast_if_small

# Words that end with a period without ending a sentence (compared in any case).
ABBREVIATIONS = ("dr.", "mr.", "mrs.", "e.g.", "i.e.", "vs.", "u.s.")
UNKNOWN_TAG = "misc"

# A token is a maximal run of letters, combining marks, digits and '_', or any
# other single character that is not white space.
TOKEN_PATTERN = r"(?U)[\p{L}\p{M}\p{Nd}_]+|[^\s\p{L}\p{M}\p{Nd}_]"


def sentence_boundary_pattern(abbreviations: tuple[str, ...] = ABBREVIATIONS) -> str:
    """Zero-width split point after a run of . ? ! followed by white space or the end.

    The split is suppressed when the white-space-delimited word ending there is
    one of ``abbreviations``.
    """
    bodies = "|".join(a[:-1].replace(".", r"\.") for a in abbreviations)
    return rf"(?U)(?<=[.?!])(?<!(?i:(?:^|\s)(?:{bodies})\.))(?=\s|$)"


READABILITY_COLUMNS = [
    "avg_letter_per_word",
    "avg_sentence_length",
    "avg_syllables_per_word",
    "char_count",
    "lexicon_count",
    "sentence_count",
    "syllable_count",
    "avg_sentence_per_word",
    "flesch_reading_ease",
    "smog_index",
    "flesch_kincaid_grade",
    "coleman_liau_index",
    "automated_readability_index",
    "dale_chall_readability_score",
    "difficult_words",
    "linsear_write_formula",
    "gunning_fog",
    "text_standard",
]


def difficult_word_counts(docs: DataFrame, easy_words: DataFrame, key: str = "path") -> DataFrame:
    """``(key, difficult_words)``: distinct lower-cased words of 2+ syllables not in the language's easy list."""
    candidates = docs.select(
        key,
        "lang",
        F.explode(
            F.array_distinct(
                F.transform(F.filter(R.words(F.col("text")), lambda w: R.syllables(w) >= 2), lambda w: F.lower(w))
            )
        ).alias("word"),
    )
    easy = broadcast_if_small(easy_words.select("lang", F.lower("word").alias("word")).distinct())
    hard = candidates.join(easy, on=["lang", "word"], how="left_anti")
    return hard.groupBy(key).agg(F.count(F.lit(1)).alias("difficult_words"))


def readability(docs: DataFrame, easy_words: DataFrame, keys: list[str], key: str = "path") -> DataFrame:
    """All readability counts, ratios and scores of each document (``keys`` kept).

    ``docs`` need ``text`` and ``lang``.
    """
    base = docs.select(*keys, "lang", "text", R.words(F.col("text")).alias("_w"))
    base = base.select("*", F.transform("_w", R.syllables).alias("_syl"))
    counts = base.select(
        *keys,
        "lang",
        "text",
        F.size("_w").cast("long").alias("lexicon_count"),
        R.char_count(F.col("text")).alias("char_count"),
        R.sentence_count(F.col("text")).alias("sentence_count"),
        F.aggregate("_syl", F.lit(0).cast("long"), lambda a, x: a + x).alias("syllable_count"),
        F.size(F.filter("_syl", lambda x: x >= 3)).cast("long").alias("_poly"),
    )
    hard = difficult_word_counts(docs.select(key, "lang", "text"), easy_words, key)
    joined = counts.join(hard, on=key, how="left").withColumn(
        "difficult_words", F.coalesce("difficult_words", F.lit(0)).cast("long")
    )
    W, S, Y, C, P = (F.col(c).cast("double") for c in ("lexicon_count", "sentence_count", "syllable_count", "char_count", "_poly"))
    D = F.col("difficult_words").cast("double")
    has_words = F.col("lexicon_count") > 0

    def when_words(expr: Column) -> Column:
        return F.when(has_words, expr)

    d_pct = F.lit(100.0) * D / W
    scores = {
        "avg_letter_per_word": when_words(C / W),
        "avg_sentence_length": when_words(W / S),
        "avg_syllables_per_word": when_words(Y / W),
        "avg_sentence_per_word": when_words(S / W),
        "flesch_reading_ease": when_words(F.lit(206.835) - F.lit(1.015) * W / S - F.lit(84.6) * Y / W),
        "smog_index": when_words(
            F.when(S >= 3, F.lit(1.043) * F.sqrt(F.lit(30.0) * P / S) + F.lit(3.1291)).otherwise(F.lit(0.0))
        ),
        "flesch_kincaid_grade": when_words(F.lit(0.39) * W / S + F.lit(11.8) * Y / W - F.lit(15.59)),
        "coleman_liau_index": when_words(F.lit(5.8) * C / W - F.lit(29.6) * S / W - F.lit(15.8)),
        "automated_readability_index": when_words(F.lit(4.71) * C / W + F.lit(0.5) * W / S - F.lit(21.43)),
        "dale_chall_readability_score": when_words(
            F.lit(0.1579) * d_pct + F.lit(0.0496) * W / S + F.when(d_pct > 5, F.lit(3.6365)).otherwise(F.lit(0.0))
        ),
        "gunning_fog": when_words(F.lit(0.4) * (W / S + F.lit(100.0) * P / W)),
        "linsear_write_formula": R.linsear_write(F.col("text"), F.col("lexicon_count")),
    }
    scored = joined.select("*", *[v.alias(k) for k, v in scores.items()])
    grade = R.consensus_grade(
        [
            F.col(c)
            for c in (
                "flesch_kincaid_grade",
                "smog_index",
                "coleman_liau_index",
                "automated_readability_index",
                "dale_chall_readability_score",
                "linsear_write_formula",
                "gunning_fog",
            )
        ],
        F.col("flesch_reading_ease"),
    )
    graded = scored.withColumn("grade", F.when(has_words, grade).cast("int"))
    text_standard = F.when(
        F.col("grade").isNotNull(),
        F.concat(R.ordinal(F.col("grade") - 1), F.lit(" and "), R.ordinal(F.col("grade")), F.lit(" grade")),
    )
    return graded.withColumn("text_standard", text_standard).drop("_poly")


def sentences(text: Column) -> Column:
    """Array of sentences, each an array of tokens; sentences without tokens are left out."""
    pieces = F.split(F.coalesce(text, F.lit("")), sentence_boundary_pattern())
    tokenized = F.transform(pieces, lambda s: F.regexp_extract_all(s, F.lit(TOKEN_PATTERN), 0))
    return F.filter(tokenized, lambda toks: F.size(toks) > 0)


def split_sentences(docs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys + (sentence, pos, token)``: one row per token, case and punctuation kept."""
    per_sentence = docs.select(*keys, F.posexplode(sentences(F.col("text"))).alias("sentence", "_toks"))
    return per_sentence.select(
        *keys, F.col("sentence").cast("int"), F.posexplode("_toks").alias("pos", "token")
    ).withColumn("pos", F.col("pos").cast("int"))


def tag_with_lexicon(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``tag``: the lexicon tag of the exact token, else of the lower-cased token, else 'misc'."""
    lex = lexicon.select("lang", "token", "tag").dropDuplicates(["lang", "token"])
    exact = broadcast_if_small(lex.select("lang", "token", F.col("tag").alias("_exact")))
    lower = broadcast_if_small(lex.select("lang", F.col("token").alias("_lower"), F.col("tag").alias("_low")))
    tagged = tokens.join(exact, on=["lang", "token"], how="left").withColumn("_lower", F.lower("token"))
    tagged = tagged.join(lower, on=["lang", "_lower"], how="left")
    return tagged.withColumn("tag", F.coalesce("_exact", "_low", F.lit(UNKNOWN_TAG))).drop("_exact", "_low", "_lower")


def tag_sets(lexicon: DataFrame) -> DataFrame:
    """``(lang, tags)``: sorted tag set of each language (lexicon tags plus 'misc')."""
    return lexicon.groupBy("lang").agg(
        F.array_sort(F.array_distinct(F.array_union(F.collect_set("tag"), F.array(F.lit(UNKNOWN_TAG))))).alias("tags")
    )


def tag_counts(docs: DataFrame, tagged: DataFrame, lexicon: DataFrame, key: str = "path") -> DataFrame:
    """``(key, tag, n)`` for every document and every tag of its language, zero-filled."""
    counts = tagged.groupBy(key, "tag").agg(F.count(F.lit(1)).alias("n"))
    grid = docs.select(key, "lang").join(F.broadcast(tag_sets(lexicon)), on="lang").select(
        key, F.explode("tags").alias("tag")
    )
    return grid.join(counts, on=[key, "tag"], how="left").select(
        key, "tag", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


# --- weighted tagging --------------------------------------------------------

_START = ("-START-", "-START2-")
_END = ("-END-", "-END2-")


def _shape(word: str) -> str:
    """Word form used by the context features: hyphenated, years and numbers folded."""
    if "-" in word and word[0] != "-":
        return "!HYPHEN"
    if word.isdigit() and len(word) == 4:
        return "!YEAR"
    if word and word[0].isdigit():
        return "!DIGITS"
    return word.lower()


def _features(i: int, word: str, context: list[str], prev: str, prev2: str) -> list[str]:
    i += len(_START)
    return [
        "bias",
        "i suffix " + word[-3:],
        "i pref1 " + word[:1],
        "i-1 tag " + prev,
        "i-2 tag " + prev2,
        "i tag+i-2 tag " + prev + " " + prev2,
        "i word " + context[i],
        "i-1 tag+i word " + prev + " " + context[i],
        "i-1 word " + context[i - 1],
        "i-1 suffix " + context[i - 1][-3:],
        "i-2 word " + context[i - 2],
        "i+1 word " + context[i + 1],
        "i+1 suffix " + context[i + 1][-3:],
        "i+2 word " + context[i + 2],
    ]


def tag_sentence(tokens: list[str], lexicon: dict[str, str], weights: dict[str, dict[str, float]]) -> list[str]:
    """Greedy left-to-right tags: a lexicon hit wins, else the best summed feature weight.

    Ties between tags go to the tag first in code-point order; with no weights
    at all the token is 'misc'.
    """
    context = [*_START, *[_shape(t) for t in tokens], *_END]
    prev, prev2 = _START
    tags = []
    for i, token in enumerate(tokens):
        tag = lexicon.get(token) or lexicon.get(token.lower())
        if tag is None:
            scores: dict[str, float] = defaultdict(float)
            for feature in _features(i, token, context, prev, prev2):
                for t, w in weights.get(feature, {}).items():
                    scores[t] += w
            tag = min(scores.items(), key=lambda kv: (-kv[1], kv[0]))[0] if scores else UNKNOWN_TAG
        tags.append(tag)
        prev2, prev = prev, tag
    return tags


def _row_key(*parts: str) -> int:
    """64 bits of a digest, as :class:`TagTable` sorts its rows by."""
    return int.from_bytes(hashlib.md5("\0".join(parts).encode()).digest()[:8], "big")


class TagTable:
    """Tags and weights by language and name (a token or a feature), as sorted arrays of about 20 bytes a row.

    Names are kept as 64-bit digests; looked-up rows are remembered in a bounded cache.
    """

    def __init__(self, table: DataFrame, name: str) -> None:
        """``table`` has ``lang``, the column ``name``, ``tag`` and, for features, ``weight``."""
        digest = F.unhex(F.substring(F.md5(F.concat_ws("\0", "lang", name)), 1, 16))
        weight = F.col("weight").cast("double") if "weight" in table.columns else F.lit(0.0)
        rows = table.select(digest.alias("key"), "tag", weight.alias("weight")).toArrow().combine_chunks()
        keys = np.frombuffer(b"".join(rows["key"].to_pylist()), ">u8").astype(np.uint64)
        tags = rows["tag"].combine_chunks().dictionary_encode()
        order = np.lexsort((tags.indices.to_numpy(), keys))
        self.keys, self.tags, self.weights = keys[order], tags.indices.to_numpy()[order].astype(np.int16), rows["weight"].to_numpy()[order]
        self.names = tags.dictionary.to_pylist()

    def rows(self, lang: str, name: str) -> dict[str, float]:
        """Weight of each tag."""
        key = np.uint64(_row_key(lang, name))
        span = slice(np.searchsorted(self.keys, key), np.searchsorted(self.keys, key, side="right"))
        return dict(zip([self.names[tag] for tag in self.tags[span]], self.weights[span].tolist()))


_REMEMBERED = 1 << 17


class _Weights:
    """The features of one language."""

    def __init__(self, table: TagTable, lang: str) -> None:
        self.rows = lru_cache(_REMEMBERED)(partial(table.rows, lang))

    def get(self, name: str, default: dict[str, float]) -> dict[str, float]:
        return self.rows(name) or default


class _Lexicon:
    """The tokens of one language."""

    def __init__(self, table: TagTable, lang: str) -> None:
        self.get = lru_cache(_REMEMBERED)(lambda token: next(iter(table.rows(lang, token)), None))


def weighted_tagger(spark, lexicon: DataFrame, weights: DataFrame):
    """A Column function ``(lang, tokens) -> tags`` backed by broadcast model tables (see :class:`TagTable`)."""
    shipped = spark.sparkContext.broadcast((TagTable(lexicon, "token"), TagTable(weights, "feature")))

    @F.pandas_udf(ArrayType(StringType()))
    def _tag(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        tokens_of, features_of = shipped.value
        models: dict[str, tuple[_Lexicon, _Weights]] = {}
        for langs, sentences_ in batches:
            for lang in langs.unique():
                models.setdefault(lang, (_Lexicon(tokens_of, lang), _Weights(features_of, lang)))
            yield pd.Series([tag_sentence(list(tokens), *models[lang]) for lang, tokens in zip(langs, sentences_)])

    return _tag


def tag_weighted(docs: DataFrame, keys: list[str], tagger) -> DataFrame:
    """``keys + (sentence, pos, token, tag)`` from the weighted tagger."""
    per_sentence = docs.select(*keys, "lang", F.posexplode(sentences(F.col("text"))).alias("sentence", "_toks"))
    tagged = per_sentence.withColumn("_tags", tagger(F.col("lang"), F.col("_toks")))
    return tagged.select(
        *keys,
        "lang",
        F.col("sentence").cast("int"),
        F.posexplode(F.arrays_zip(F.col("_toks").alias("token"), F.col("_tags").alias("tag"))).alias("pos", "_tt"),
    ).select(*keys, "lang", "sentence", F.col("pos").cast("int"), F.col("_tt.token").alias("token"), F.col("_tt.tag").alias("tag"))
