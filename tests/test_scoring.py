"""Saved-model labelling against a plain-Python scorer over the same model tables."""

import math
import re
import sys
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lexiflow.functions.text import ASCII_PUNCTUATION, fold_text
from lexiflow.operators.scoring import score_with_models
from lexiflow.plans import model_jobs
from lexiflow.session import read_table

STRIP = re.compile("[" + re.escape(ASCII_PUNCTUATION) + "".join(
    re.escape(chr(c)) for c in range(sys.maxunicode + 1) if chr(c).isdigit()) + "]")


def _tokens(text):
    # Unicode White_Space characters, the separators of the tokenizer.
    spaces = "[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
    return [t for t in re.split(spaces, STRIP.sub("", fold_text(text or ""))) if t]


def _score_all(spark, data_dir, model_id):
    models = {r["model_id"]: r for r in read_table(spark, data_dir, "models").collect()}
    m = models[model_id]
    weights = [r for r in read_table(spark, data_dir, "model_weights").collect() if r["model_id"] == model_id]
    stops = {r["word"] for r in read_table(spark, data_dir, "stop_words").collect() if r["lang"] == m["lang"]}
    stems = {}
    for r in read_table(spark, data_dir, "stems").collect():
        if r["lang"] == m["lang"]:
            tok, stem = fold_text(r["token"]), fold_text(r["stem"])
            stems[tok] = min(stems.get(tok, stem), stem)
    idf = {r["term"]: r["idf"] for r in weights if r["term"] is not None}
    coef = defaultdict(dict)
    intercept = {}
    for r in weights:
        key = (r["class_id"], r["other_id"])
        if r["term"] is None:
            intercept[key] = r["coef"]
        else:
            coef[key][r["term"]] = r["coef"]
    docs = model_jobs.C.read_documents(model_jobs.corpus_files(spark, data_dir), m["corpus"]).select("path", "text").collect()
    out = {}
    for d in docs:
        toks = _tokens(d["text"])
        if m["stemmed"]:
            toks = [t if t in stops else stems.get(t, t) for t in toks]
        if m["stop_words"]:
            toks = [t for t in toks if t not in stops]
        terms = [" ".join(toks[i:i + n]) for n in range(m["ngram_lo"], m["ngram_hi"] + 1) for i in range(len(toks) - n + 1)]
        tf = Counter(t for t in terms if t in idf)
        w = {t: c * (idf[t] if (m["use_idf"] and idf[t] is not None) else 1.0) for t, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in w.values()))
        w = {t: v / norm for t, v in w.items()} if norm else {}
        scores = {k: intercept[k] + sum(v * coef[k].get(t, 0.0) for t, v in w.items()) for k in intercept}
        if m["rule"] == "sign":
            pred = 1 if next(iter(scores.values())) > 0 else 0
        elif m["rule"] == "max":
            pred = min(scores, key=lambda k: (-scores[k], k[0]))[0]
        else:
            votes = Counter(a if s > 0 else b for (a, b), s in scores.items())
            classes = {c for k in scores for c in k}
            pred = min(classes, key=lambda c: (-votes.get(c, 0), c))
        out[d["path"]] = pred
    return out


@pytest.mark.parametrize("model_id", [4100731, 4100732, 4100733, 4100734])
def test_labels_match_plain_python(spark, sf0001, model_id):
    got = {r["path"]: r["class_id"] for r in model_jobs.label_incoming(spark, sf0001, model_id).collect()}
    assert got == _score_all(spark, sf0001, model_id)


def test_all_models_label_their_corpora_in_one_pass_each(spark, sf0001):
    """Together they give the labels that they give one by one; models with equal settings share the analyzed texts."""
    ids = [row.model_id for row in read_table(spark, sf0001, "models").collect()]
    alone = {row.path: row.class_id for model_id in ids for row in model_jobs.label_incoming(spark, sf0001, model_id).collect()}
    assert {row.path: row.class_id for row in model_jobs.label_incoming(spark, sf0001).collect()} == alone

    one = model_jobs.load_model(spark, sf0001, ids[0])
    twin = replace(one, model_id=5, weights=one.weights.withColumn("model_id", F.lit(5).cast("long")))
    docs = model_jobs.C.read_documents(model_jobs.corpus_files(spark, sf0001)).select("corpus", "path", "text")
    scored = lambda models: score_with_models(docs, models, model_jobs.language_resources(spark, sf0001), ["path"])
    analyses = lambda models: scored(models)._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython")
    assert analyses([one, twin]) == analyses([one])
    labels = [{(row.path, row.class_id) for row in scored([one, twin]).where(F.col("model_id") == model_id).collect()} for model_id in (ids[0], 5)]
    assert labels[0] == labels[1] and labels[0]
