"""Readability measures against the counting rules written out in plain Python."""

import math
import re

import pytest

from lexiflow.functions.text import ASCII_PUNCTUATION
from lexiflow.plans import profile_jobs
from lexiflow.plans.corpus_jobs import all_documents
from lexiflow.session import read_table

PUNCT = re.compile("[" + re.escape(ASCII_PUNCTUATION) + "]")
# Unicode White_Space characters.
SPACE = "[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


SCORES = (
    "avg_letter_per_word", "avg_sentence_length", "avg_syllables_per_word", "avg_sentence_per_word", "flesch_reading_ease", "smog_index",
    "flesch_kincaid_grade", "coleman_liau_index", "automated_readability_index", "dale_chall_readability_score", "gunning_fog", "linsear_write_formula",
)


def words(text):
    return [w for w in re.split(SPACE + "+", PUNCT.sub("", text)) if w]


def syllables(word):
    w = word.lower()
    n = len(re.findall("[aeiouy]+", w)) - (1 if w.endswith("e") and not w.endswith("le") else 0)
    return max(n, 1)


def sentences(text):
    return max(sum(1 for piece in re.split("[.?!]", text) if len(words(piece)) > 2), 1)


def measures(text, easy):
    ws = words(text)
    w, s = len(ws), sentences(text)
    y = sum(syllables(x) for x in ws)
    c = len(re.sub(SPACE, "", text))
    poly = sum(1 for x in ws if syllables(x) >= 3)
    hard = len({x.lower() for x in ws if syllables(x) >= 2} - easy)
    out = {"lexicon_count": w, "sentence_count": s, "syllable_count": y, "char_count": c, "difficult_words": hard}
    if w == 0:
        return out | dict.fromkeys(SCORES)
    sample = [p for p in re.split(SPACE + "+", text) if p][:100]
    points = sum(3 if syllables(PUNCT.sub("", p)) >= 3 else 1 for p in sample)
    r = points / sentences(" ".join(sample))
    hard_share = 100 * hard / w
    return out | {
        "avg_letter_per_word": c / w,
        "avg_sentence_length": w / s,
        "avg_syllables_per_word": y / w,
        "avg_sentence_per_word": s / w,
        "flesch_kincaid_grade": 0.39 * w / s + 11.8 * y / w - 15.59,
        "coleman_liau_index": 5.8 * c / w - 29.6 * s / w - 15.8,
        "automated_readability_index": 4.71 * c / w + 0.5 * w / s - 21.43,
        "dale_chall_readability_score": 0.1579 * hard_share + 0.0496 * w / s + (3.6365 if hard_share > 5 else 0),
        "flesch_reading_ease": 206.835 - 1.015 * w / s - 84.6 * y / w,
        "smog_index": 1.043 * math.sqrt(30 * poly / s) + 3.1291 if s >= 3 else 0.0,
        "gunning_fog": 0.4 * (w / s + 100 * poly / w),
        "linsear_write_formula": r / 2 if r > 20 else (r - 2) / 2,
    }


def test_readability_matches_plain_rules(spark, sf0001):
    got = {r["path"]: r for r in profile_jobs._readability(spark, sf0001).collect()}
    docs = all_documents(spark, sf0001).select("path", "lang", "text").collect()
    easy_rows = read_table(spark, sf0001, "easy_words").collect()
    easy = {}
    for e in easy_rows:
        easy.setdefault(e["lang"], set()).add(e["word"].lower())
    assert len(got) == len(docs)
    for d in docs:
        want = measures(d["text"], easy.get(d["lang"], set()))
        row = got[d["path"]]
        for key, value in want.items():
            if value is None or row[key] is None:
                assert value is None and row[key] is None, (d["path"], key)
            else:
                assert row[key] == pytest.approx(value, rel=1e-12, abs=1e-12), (d["path"], key)


def test_formula_fixture(spark):
    from pyspark.sql import functions as F

    grade = spark.createDataFrame([(9.91, 11.2, 8.82, 9.765, 6.5233, 10.0, 12.0, 59.635)],
                                  "a double, b double, c double, d double, e double, f double, g double, ease double")
    from lexiflow.functions.readability import consensus_grade

    out = grade.select(consensus_grade([F.col(x) for x in "abcdefg"], F.col("ease")).alias("g")).collect()[0]["g"]
    assert out == 10
