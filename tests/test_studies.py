"""Studies of classifiers against plain Python on a small made-up corpus."""

import hashlib
import math
import threading
from collections import defaultdict

import numpy as np
import pytest
from test_search import write_tables
from lexiflow.operators.scoring import score_documents
from lexiflow.plans import corpus_jobs, model_jobs, profile_jobs, review_jobs


@pytest.fixture(scope="module")
def texts():
    """(class, file name, text) of documents whose authors have words of their own."""
    chooser = np.random.default_rng(5)
    rows = []
    for i in range(60):
        label, author = ("left", "right")[i % 2], "abbcccddde"[i % 10]
        words = [*chooser.choice(["sa", "sb", "sc", "sd", "se", "sf"], 5), *chooser.choice([f"own{author}", f"of{label}", "sg"], 2)]
        rows.append((label, f"{author}_{i}.txt", " ".join(words)))
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("studies"))
    write_tables(spark, path, texts, [(None, 1.0, 1, 1, False, True, 1.0, None)])
    return path


def folds_by_class(texts, k=3):
    """Fold and place within its class of every document."""
    ordered = sorted(texts, key=lambda row: (row[0], hashlib.md5(f"0:labelled/made/{row[0]}/{row[1]}".encode()).hexdigest()))
    return {row: place % k for place, row in enumerate(ordered)}


def weighted_f1(pairs):
    total = 0.0
    for label in ("left", "right"):
        hits = sum(a == b == label for a, b in pairs)
        total += sum(a == label for a, _ in pairs) * 2 * hits / max(1, sum(a == label for a, _ in pairs) + sum(b == label for _, b in pairs))
    return total / len(pairs)


def test_labelling_queue_orders_by_margin(spark, sf0001):
    queue = defaultdict(list)
    for row in review_jobs.labelling_queue(spark, sf0001).orderBy("model_id", "rank").collect():
        queue[row.model_id].append(row)
    labels = {row.path: row.label for row in model_jobs.label_incoming(spark, sf0001).collect()}
    for model_id, rows in queue.items():
        model = model_jobs.load_model(spark, sf0001, model_id)
        docs = model_jobs.C.read_documents(model_jobs.corpus_files(spark, sf0001), model.corpus).select("path", "text")
        scored = score_documents(docs, model, corpus_jobs.language_resources(spark, sf0001)).collect()
        margins = {}
        for doc in scored:
            scores = [score.score for score in doc.scores]
            if model.rule == "sign":
                margins[doc.path] = abs(scores[0])
            elif model.rule == "max":
                margins[doc.path] = sorted(scores)[-1] - sorted(scores)[-2]
            else:
                margins[doc.path] = min(abs(s.score) for s in doc.scores if doc.class_id in (s.class_id, s.other_id))
        assert sum(row.n_copies for row in rows) == len(scored) and [row["rank"] for row in rows] == list(range(1, len(rows) + 1))
        assert [row.margin for row in rows] == pytest.approx([margins[row.path] for row in rows]) and all(row.label == labels[row.path] for row in rows)
        assert [row.margin for row in rows] == pytest.approx(sorted(row.margin for row in rows))


def test_feature_sheet_from_texts_follows_its_parts(spark, sf0001, tmp_path):
    rows = {row.path: row for row in profile_jobs.text_to_feature_sheet(spark, sf0001, out_dir=str(tmp_path / "sheets")).collect()}
    measures = {row.path: row for row in profile_jobs.readability_profile(spark, sf0001, "speech").collect()}
    tags = {row.path: row for row in profile_jobs.pos_profile_job(spark, sf0001).collect()}
    assert rows.keys() == measures.keys() == tags.keys() and rows
    for path, row in rows.items():
        words, tagged = measures[path].lexicon_count, tags[path]
        assert row.Stat_text_standard == measures[path].text_standard and row.Stat_flesch_reading_ease == max(0, measures[path].flesch_reading_ease or 0)
        assert row.POS_adj == tagged.adj and (row.POS_nounsg is None if not words else row.POS_nounsg == pytest.approx(100 * tagged.nounsg / words, abs=6e-4))
        assert "LIWC_WC" not in row.asDict() and (row.Stat_Brunet is None) == (row.Stat_N_tokens == 0)
    header = spark.read.text(str(tmp_path / "sheets")).where("value like 'Filename%'").select("value").distinct().collect()
    assert len(header) == 1 and header[0].value.split("\t")[:3] == ["Filename", "Stat_Brunet", "Stat_PNR"]
