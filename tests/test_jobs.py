"""Whole jobs against plain Python over the tokens and labels they start from."""

import math
import os
from collections import Counter, defaultdict

import pytest

from lexiflow.plans import corpus_jobs, model_jobs, profile_jobs
from lexiflow.session import read_table


@pytest.fixture(scope="module")
def tokens(spark, sf0001):
    return {row.path: row.tokens for row in corpus_jobs.tokenize(spark, sf0001).collect()}


@pytest.fixture(scope="module")
def classes(spark, sf0001):
    """Tokens of the documents of each corpus and class."""
    found = defaultdict(list)
    rows = corpus_jobs.labelled(spark, sf0001, None).select("path", "corpus", "label_name").collect()
    lists = {row.path: row.tokens for row in corpus_jobs.tokenize(spark, sf0001).collect()}
    for row in rows:
        found[row.corpus, row.label_name].append(lists[row.path])
    return found


def test_corpus_statistics(spark, sf0001, classes):
    got = {(row.corpus, row.label_name): row[2:] for row in corpus_jobs.corpus_statistics(spark, sf0001).collect()}
    assert got.keys() == classes.keys()
    for key, docs in classes.items():
        total = sum(map(len, docs))
        assert got[key] == (len(docs), sum(not doc for doc in docs), total, len({t for doc in docs for t in doc}), pytest.approx(total / len(docs)))


def test_corpus_statistics_tokenize_each_text_once(spark, sf0001):
    plan = corpus_jobs.corpus_statistics(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_length_quantiles_are_within_one_percent_of_rank(spark, sf0001, classes):
    rows = corpus_jobs.document_length_quantiles(spark, sf0001).collect()
    assert len(rows) == 3 * len(classes)
    for row in rows:
        lengths = sorted(map(len, classes[row.corpus, row.label_name]))
        low, high = sum(n < row.value for n in lengths), sum(n <= row.value for n in lengths)
        slack = 0.01 * len(lengths) + 1
        assert row.value in lengths and low - slack <= row.q * len(lengths) <= high + slack


def test_vocabulary_sizes_are_within_five_percent(spark, sf0001, classes):
    exact = defaultdict(set)
    for (corpus, _), docs in classes.items():
        for doc in docs:
            for n in (1, 2, 3):
                exact[corpus, n].update(zip(*[doc[i:] for i in range(n)]))
    got = {(row.corpus, row.n): row.n_distinct for row in corpus_jobs.vocabulary_size_estimate(spark, sf0001).collect()}
    assert got == {key: pytest.approx(len(grams), rel=0.05) for key, grams in exact.items()}


def test_token_and_type_counts(spark, sf0001, tokens):
    got = {row.path: (row.n_tokens, row.n_types) for row in corpus_jobs.token_type_counts(spark, sf0001).collect()}
    assert got == {path: (len(found), len(set(found))) for path, found in tokens.items()}


def test_custom_tokenizer_keeps_the_callers_tokens(spark, sf0001):
    normal = {row.path: row[1] for row in corpus_jobs.normalize_text(spark, sf0001).collect()}
    paths = [row.path for row in corpus_jobs.labelled(spark, sf0001, "reviews", with_class=False).collect()]
    got = {(row.path, row.term): row.tf for row in corpus_jobs.custom_tokenizer(spark, sf0001).collect()}
    assert got == {(path, term): n for path in paths for term, n in Counter(t for t in normal[path].split(" ") if t).items()}


def test_unseen_documents_use_the_labelled_vocabulary(spark, sf0001, tokens):
    known = [tokens[row.path] for row in corpus_jobs.labelled(spark, sf0001, "reviews", with_class=False).collect()]
    df = Counter(term for doc in known for term in set(doc))
    expected = {}
    for row in corpus_jobs.read_documents(spark, sf0001, "reviews").collect():
        weights = {term: n * (math.log((1 + len(known)) / (1 + df[term])) + 1) for term, n in Counter(tokens[row.path]).items() if term in df}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        expected |= {(row.path, term): pytest.approx(w / norm) for term, w in weights.items()} or {(row.path, None): None}
    assert {(row.path, row.term): row.weight for row in model_jobs.vectorize_unseen(spark, sf0001).collect()} == expected


def test_report_starts_with_its_header(spark, sf0001, tmp_path):
    out = str(tmp_path / "labels")
    rows = model_jobs.write_predictions(spark, sf0001, out_dir=out).collect()
    parts = sorted(name for name in os.listdir(f"{out}/report") if name.startswith("part-"))
    lines = [line for name in parts for line in open(f"{out}/report/{name}", encoding="utf-8").read().split("\n") if line]
    assert lines[0] == "File name".ljust(100) + "  |  " + "Label".ljust(10) and lines[1] == "-" * len(lines[0])
    assert sorted(lines[2:]) == sorted(row.line for row in rows) == sorted(f"{row.file_name:<100}  |  {row.label:<10}" for row in rows)


def test_binary_and_fold_scores(spark, sf0001):
    model = spark.read.parquet(f"{sf0001}/models.parquet").agg({"model_id": "min"}).first()[0]
    for row in model_jobs.fold_score_summary(spark, sf0001).where("stat = 'mean'").collect():
        folds = model_jobs.fold_score_summary(spark, sf0001, model).where("stat = 'fold'").collect()
        assert row.accuracy == pytest.approx(sum(fold.accuracy for fold in folds) / len(folds))
        assert row.f1_weighted == pytest.approx(sum(fold.f1_weighted for fold in folds) / len(folds))
    for row in model_jobs.binary_metrics(spark, sf0001).collect():
        assert row.f1 == pytest.approx(2 * row.precision * row.recall / (row.precision + row.recall) if row.precision + row.recall else 0.0)


def test_tag_counts_cover_every_token_and_sheets_keep_every_file(spark, sf0001):
    wide = profile_jobs.pos_profile_job(spark, sf0001)
    weighted = Counter(row.path for row in profile_jobs.pos_tag_weighted(spark, sf0001).select("path").collect())
    tags = [name for name in wide.columns if name not in ("path", "file_name", "label_name")]
    counts = {row.path: sum(row[tag] for tag in tags) for row in wide.collect()}
    assert {path: n for path, n in counts.items() if n} == {path: n for path, n in weighted.items() if path in counts}


def test_class_means_of_readability(spark, sf0001):
    profile = profile_jobs.readability_profile_job(spark, sf0001).toPandas()
    means = profile.groupby("label_name")["gunning_fog"].mean()
    for row in profile_jobs.readability_by_class(spark, sf0001).collect():
        assert row.n_docs == (profile.label_name == row.label_name).sum()
        assert row.mean_gunning_fog == pytest.approx(means[row.label_name])


def test_merged_features_equal_their_parts(spark, sf0001):
    merged = profile_jobs.merge_feature_tables(spark, sf0001).collect()
    name = lambda path: tuple(path.split("/")[-2:])
    profile = {name(row.path): row for row in profile_jobs.readability_profile(spark, sf0001, "speech").collect()}
    types = {name(row.path): row for row in corpus_jobs.token_type_counts(spark, sf0001).collect() if "labelled/speech" in row.path}
    tags = {}
    for row in profile_jobs.pos_tag_counts(spark, sf0001).collect():
        if "labelled/speech" in row.path:
            tags.setdefault(name(row.path), {})["POS_" + row.tag] = row.n
    assert sorted((row.label_name, row.Filename) for row in merged) == sorted(profile)
    for row in merged:
        key = row.label_name, row.Filename
        assert (row.Stat_N_tokens, row.Stat_N_types) == (types[key].n_tokens, types[key].n_types)
        assert all(row[f"Stat_{column}"] == profile[key][column] for column in profile[key].__fields__[3:])
        assert {column: row[column] for column in tags[key]} == tags[key]


def test_saved_models_come_back_unchanged(spark, sf0001, tmp_path):
    columns = ["model_id", "class_id", "other_id", "term", "idf", "coef"]
    saved = model_jobs.save_load_model(spark, sf0001, out_dir=str(tmp_path / "models")).select(*columns)
    weights = read_table(spark, sf0001, "model_weights").select(*columns)
    assert saved.exceptAll(weights).isEmpty() and weights.exceptAll(saved).isEmpty()
    classes = spark.read.parquet(str(tmp_path / "models" / "*" / "model_classes"))
    assert classes.exceptAll(read_table(spark, sf0001, "model_classes").select(*classes.columns)).isEmpty() and not classes.isEmpty()
