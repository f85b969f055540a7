"""Vectors, archives, toxicity, components and the pipeline on small tables."""

import gzip
import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lexiflow.llm import toxicity, vectors, warc
from lexiflow.llm.components import connected_components
from lexiflow.session import new_scratch_dir


def test_components_equal_union_find(spark):
    chooser = random.Random(2)
    links = [(chooser.randrange(300), chooser.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1060)] + [(2000, i) for i in range(2001, 2100)]
    smallest = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    frame = spark.createDataFrame([*links, (None, 5), (7000, 7000)], "x bigint, y bigint")
    found = {row.node: row.component for row in connected_components(frame).collect()}
    assert found == {node: low for node, low in smallest.items() if any(node in link and link[0] != link[1] for link in links)}
    assert connected_components(frame.limit(0)).count() == 0


def test_vector_links_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 64)
    source = np.random.default_rng(1)
    near = source.standard_normal(16) + 0.08 * source.standard_normal((300, 16))
    rows = np.concatenate([source.standard_normal((200, 16)), near, np.repeat(source.standard_normal((1, 16)), 30, axis=0)]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1.0, 2.0]]
    data = [(i, [float(x) for x in row], 1) for i, row in enumerate(rows)] + [(1000 + i, row, 1) for i, row in enumerate(odd)]
    frame = spark.createDataFrame(data, "vec_id bigint, embedding array<float>, component int")
    found = {row.vec_id: row for row in vectors.near_duplicate_vectors(frame, window=32).collect()}
    units = rows.astype(np.float64) / np.linalg.norm(rows.astype(np.float64), axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    assert [found[i].n_links for i in range(len(rows))] == (linked.sum(1) - 1).tolist()
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))
    assert sum(row.kept for row in found.values()) == len({row.component_id for row in found.values()})


def test_vector_links_in_a_dense_topic_are_found(spark):
    source = np.random.default_rng(8)
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    topic = unit(np.sqrt(0.88) * unit(source.normal(size=(1, 64))) + np.sqrt(0.12) * unit(source.normal(size=(6000, 64))))
    aside = source.normal(size=(600, 64))
    aside = unit(aside - (aside * topic[:600]).sum(1, keepdims=True) * topic[:600])
    rows = np.concatenate([topic, 0.955 * topic[:600] + np.sqrt(1 - 0.955**2) * aside, unit(source.normal(size=(3000, 64)))]).astype(np.float32)
    frame = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id int, embedding array<float>")
    found = {row.vec_id: row for row in vectors.near_duplicate_vectors(frame).collect()}
    assert sum(found[i].component_id == found[6000 + i].component_id for i in range(600)) >= 597


def test_archives_round_trip(spark):
    long, other = "<p>é" + "x" * 1200, "y" * 999
    rows = [(1, "http://a/\r\nb", long), (5, "u", long), (3, None, long), (7, "u", other), (8, "u", other), (9, "u", None), (None, "u", ""), (10, "u", "a\r\n\r\nWARC/1.1\n")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    path = new_scratch_dir(spark, "archive")
    warc.write_archive(pages, path)
    records = warc.read_archive(spark, path)
    found = {row.record_id and int(row.record_id.split(":")[-1]): row for row in records.collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        row, payload = found[page_id], (html or "")
        revisit = page_id in (1, 3)
        assert row.record_type == ("revisit" if revisit else "response") and row.payload == ("" if revisit else payload)
        assert row.payload_bytes == len(payload.encode()) and row.payload_digest == hashlib.sha1(payload.encode()).hexdigest()
        assert row.refers_to == ("urn:page:5" if revisit else None)
    few = warc.read_archive(spark, path, "record_type string, record_id string").where("record_type = 'revisit'")
    assert few.count() == 2
    assert records.where(F.col("record_id").isin("urn:page:7", "urn:page:8") & (F.length("payload") > 5)).count() == 2


def test_damaged_archives_show_in_length_and_digest(spark, tmp_path):
    text = "x" * 1500
    pages = spark.createDataFrame([(1, "u", text), (2, "u", text), (3, "u", "some text"), (4, "u", None)], "page_id int, url string, html string")
    path = new_scratch_dir(spark, "archive")
    warc.write_archive(pages.coalesce(1), path)
    rows = lambda folder: {row.page_id: tuple(row)[1:] for row in warc.archived_records(spark, folder).collect()}
    digest = lambda text: hashlib.sha1(text.encode()).hexdigest()
    sound = rows(path)
    assert sound == {
        1: (1500, digest(text), "revisit", 2), 2: (1500, digest(text), "response", None), 3: (9, digest("some text"), "response", None), 4: (0, digest(""), "response", None)
    }
    # one letter of a payload is changed on purpose
    archive = b"".join(gzip.open(file).read() for file in Path(path.removeprefix("file:")).glob("part-*"))
    (tmp_path / "part-0.warc").write_bytes(archive.replace(b"some text", b"some test"))
    assert rows(str(tmp_path)) == sound | {3: (9, digest("some test"), "response", None)}


def test_spark_names_of_object_stores_are_known():
    assert warc.arrow_path("s3a://bucket/a") == "s3://bucket/a" and warc.arrow_path("dbfs:/a/b") == "/dbfs/a/b"
    assert warc.arrow_path("/a/b") == "/a/b" and warc.arrow_path("gs://a/b") == "gs://a/b"


#: Invented insults for the test.
INSULTS = ["grumblefoot", "mudbrain", "snotrag", "wormface"]


@pytest.fixture(scope="module")
def labelled(spark):
    chooser = random.Random(6)
    words = ["".join(chooser.choices("abcdefghij", k=6)) for _ in range(300)]
    rows = []
    for doc_id in range(600):
        text = chooser.choices(words, k=40)
        if toxic := doc_id % 5 == 0:
            text[3:3] = ["you", chooser.choice(INSULTS), chooser.choice(INSULTS)]
        rows.append((doc_id, " ".join(text), int(toxic), "s"))
    docs = spark.createDataFrame([*rows, (900, None, None, "s"), (901, "", None, "s"), (None, "x", None, "s")], "doc_id bigint, text string, toxic int, score string")
    return docs


def test_toxicity_on_held_out_rows(labelled):
    labels = labelled.select("doc_id", "toxic")
    model = toxicity.fit_toxicity(labelled, labels.where(~toxicity.held_out(F.col("doc_id"))))
    scored = model.score(labelled.select("doc_id", "text", F.lit("kept").alias("length"), F.lit(1).alias("raw")))
    assert scored.columns == ["doc_id", "length", "raw", "score"] and scored.where("length = 'kept' and raw = 1").count() == 603
    assert scored.count() == 603 and scored.where("score is null or score < 0 or score > 1").count() == 0
    right = scored.join(labels.dropna(), "doc_id").where(toxicity.held_out(F.col("doc_id"))).select(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("int").alias("r"))
    assert right.agg(F.avg("r")).first()[0] > 0.97


def test_lexicon_equals_plain_counting(spark):
    rows = [(f"{stem}{text} word{text % 7}", text % 2, int(text % 3 == 0)) for text in range(60) for stem in ["vile" if text % 3 == 0 else "mild"]]
    sizes = {(fold, toxic): sum(row[1:] == (fold, toxic) for row in rows) for fold in (0, 1) for toxic in (0, 1)}
    counts = toxicity.stem_counts(spark.createDataFrame(rows, "text string, fold int, toxic int"))
    held = lambda stem, toxic: sum(stem in toxicity.stems_of(text) for text, _, label in rows if label == toxic)
    stems = {stem for text, *_ in rows for stem in toxicity.stems_of(text)}
    odds = {stem: np.log((held(stem, 1) + 0.5) / 21) - np.log((held(stem, 0) + 0.5) / 41) for stem in stems if held(stem, 1) >= 3}
    assert toxicity.learn_lexicon(counts, sizes, [0, 1]) == pytest.approx({stem: weight for stem, weight in odds.items() if weight > 1.5})


def test_toxicity_without_both_classes(labelled):
    for condition, score in (("toxic = 1", 1.0), ("toxic = 0", 0.0), ("false", 0.0)):
        model = toxicity.fit_toxicity(labelled, labelled.where(condition))
        assert model.score(labelled.select("doc_id", "text")).agg(F.min("score"), F.max("score")).first() == (score, score)


def test_pipeline_stages_drop_the_right_documents(spark, sf0001, tmp_path):
    """Invented words and insults; each document but the first ones has one reason to go."""
    chooser = random.Random(12)
    prose = lambda count: " ".join("".join(chooser.choices("abcdefghijklmnop", k=7)) for _ in range(count))
    toxic = lambda: " ".join([prose(12), "you", *chooser.choices(INSULTS, k=4), prose(12)])
    long, passage, item = prose(300), "\n".join(prose(10) for _ in range(6)), prose(12)
    rows = [(i, toxic() if i % 3 == 0 else prose(40)) for i in range(300)]
    rows += [(1000, long), (1001, long + " end"), (1002, f"{prose(30)} {item.upper()} {prose(30)}"), (1003, f"{prose(9)}\n{passage}"), (1004, f"{passage}\n{prose(9)}")]
    rows += [(1005, toxic()), (1006, None), (1007, ""), (None, prose(40))]
    docs = spark.createDataFrame([(*row, 5) for row in rows], "doc_id bigint, text string, removed_lines int")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    dropped = [{*range(0, 300, 3), 1005}, set(), {1001, 1007}, {1002}]
    for (_, stage), gone in zip(corpus_pipeline.STAGES, dropped):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and kept.where("removed_lines = 5").count() == len(rows) - len(gone)
        assert {row.doc_id for row in kept.collect()} == {doc_id for doc_id, _ in rows} - gone
        assert stage(spark, docs.limit(0), str(tmp_path)).isEmpty()
    cut = {row.doc_id: row.text for row in corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path)).where("doc_id > 1002").collect()}
    texts = dict(rows)
    assert cut[1003] == texts[1003] and cut[1004] == texts[1004].rpartition("\n")[2]


def test_pipeline_stages_keep_the_columns_of_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, sf0001).where("not exact").count() == 0
