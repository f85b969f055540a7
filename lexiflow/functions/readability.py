"""Readability measures as JVM column expressions (higher-order functions, no UDFs).

Counts per document:
  W  words: the text with the 32 ASCII punctuation marks deleted, split on
     white space, non-empty pieces;
  C  characters that are not white space in the original text;
  S  pieces between '.', '?' and '!' holding more than two words, at least 1;
  Y  syllables: per lower-cased word the runs of a, e, i, o, u, y, less one
     for a final 'e' not preceded by 'l', at least 1; summed;
  P  words of three or more syllables.
Scores follow the classical published formulas (Flesch 1948; Dale and Chall
1948; Gunning 1952; Smith and Senter 1967; McLaughlin 1969; Coleman and Liau
1975; Kincaid et al. 1975) on unrounded ratios; all are null without words.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from lexiflow.functions.text import split_words, strip_punctuation

VOWEL_RUN = "[aeiouy]+"


def words(text: Column) -> Column:
    """Words: ASCII punctuation deleted, split on white space, non-empty."""
    return split_words(strip_punctuation(text))


def syllables(word: Column) -> Column:
    """Syllables of one word (lower-cased here): vowel runs, silent final e, at least 1."""
    w = F.lower(word)
    silent_e = F.when(w.endswith("e") & ~w.endswith("le"), F.lit(1)).otherwise(F.lit(0))
    return F.greatest(F.regexp_count(w, F.lit(VOWEL_RUN)).cast("int") - silent_e, F.lit(1))


def sentence_count(text: Column) -> Column:
    """Pieces between sentence marks with more than two words; at least 1."""
    pieces = F.split(F.coalesce(text, F.lit("")), r"[.?!]")
    return F.greatest(F.size(F.filter(pieces, lambda p: F.size(words(p)) > 2)), F.lit(1)).cast("long")


def char_count(text: Column) -> Column:
    """Characters that are not white space."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"(?U)\s", "")).cast("long")


def _sum_ints(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def linsear_write(text: Column, n_words: Column) -> Column:
    """Linsear Write grade on the first 100 white-space pieces of the raw text."""
    sample = F.slice(split_words(text), 1, 100)
    points = _sum_ints(
        F.transform(sample, lambda p: F.when(syllables(strip_punctuation(p)) >= 3, F.lit(3)).otherwise(F.lit(1)))
    )
    r = points / sentence_count(F.array_join(sample, " "))
    grade = F.when(r > 20, r / 2).otherwise((r - 2) / 2)
    return F.when(n_words > 0, grade)


def flesch_band(ease: Column) -> Column:
    """School grades of the Flesch ease band: 90s→5, 80s→6, 70s→7, 60s→8 and 9, 50s→10, 40s→11, 30s→12, else 13."""
    return (
        F.when((ease >= 90) & (ease < 100), F.array(F.lit(5)))
        .when((ease >= 80) & (ease < 90), F.array(F.lit(6)))
        .when((ease >= 70) & (ease < 80), F.array(F.lit(7)))
        .when((ease >= 60) & (ease < 70), F.array(F.lit(8), F.lit(9)))
        .when((ease >= 50) & (ease < 60), F.array(F.lit(10)))
        .when((ease >= 40) & (ease < 50), F.array(F.lit(11)))
        .when((ease >= 30) & (ease < 40), F.array(F.lit(12)))
        .otherwise(F.array(F.lit(13)))
    )


def consensus_grade(scores: list[Column], ease: Column) -> Column:
    """Most frequent of each score's nearest integer (halves to even) and ceiling plus the ease band; lowest on ties."""
    candidates = []
    for s in scores:
        candidates.append(F.bround(s, 0).cast("int"))
        candidates.append(F.ceil(s).cast("int"))
    grades = F.concat(F.array(*candidates), flesch_band(ease))
    tallies = F.transform(
        F.array_distinct(grades), lambda g: F.struct((-F.size(F.filter(grades, lambda x: x == g))).alias("k"), g.alias("g"))
    )
    return F.array_min(tallies)["g"]


def ordinal(n: Column) -> Column:
    """English ordinal of an integer column: 1st, 2nd, 3rd, 4th, 11th ..."""
    last_two = F.pmod(n, F.lit(100))
    last = F.pmod(n, F.lit(10))
    suffix = (
        F.when((last_two >= 11) & (last_two <= 13), F.lit("th"))
        .when(last == 1, F.lit("st"))
        .when(last == 2, F.lit("nd"))
        .when(last == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )
    return F.concat(n.cast("string"), suffix)
