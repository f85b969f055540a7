"""Ingest on made-up deliveries: BOM, CRLF, invalid UTF-8, empty and hidden files, re-deliveries."""

import datetime as dt

import pytest

from lexiflow.sources import corpus as C
from lexiflow.sources.store import DocumentStore

T0 = dt.datetime(2026, 1, 1)


def _row(fid, name, content, hours, folder="pos", root="labelled"):
    path = f"{root}/reviews/{folder}/{name}" if folder else f"{root}/reviews/{name}"
    return (fid, path, root, "reviews", "en", folder, name, content, len(content), T0, T0 + dt.timedelta(hours=hours))


# Made-up deliveries, including deliberately broken content.
ROWS = [
    _row(1, "a.txt", b"\xef\xbb\xbfHello\r\nworld", 1),
    _row(2, "b.txt", b"bad \xff bytes", 1),
    _row(3, "b.txt", b"fixed later", 5),
    _row(4, "c.txt", b"first", 1),
    _row(5, "c.txt", b"broken \xc3", 9),
    _row(6, "_hidden.txt", b"", 2),
    _row(7, "d.txt", b"same arrival", 3),
    _row(8, "d.txt", b"same arrival, larger id", 3),
    _row(8, "d.txt", b"same arrival, larger id", 3),
    _row(9, "new.txt", b"incoming text", 4, folder=None, root="incoming"),
]


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(ROWS, C.CORPUS_FILE_SCHEMA)


def _expected():
    latest = {}
    for r in ROWS:
        key = (r[10], r[0])
        if r[1] not in latest or key > latest[r[1]][0]:
            latest[r[1]] = (key, r)
    out = {}
    for path, (_, r) in latest.items():
        try:
            text = r[7].decode("utf-8")
        except UnicodeDecodeError:
            continue
        out[path] = text[1:] if text.startswith("\ufeff") else text
    return out


def test_current_documents_match_brute_force(files):
    got = {r["path"]: r["text"] for r in C.current_documents(files).collect()}
    assert got == _expected()
    assert got["labelled/reviews/pos/a.txt"] == "Hello\r\nworld"
    assert "labelled/reviews/pos/c.txt" not in got


def test_quarantine_reasons(files):
    got = {(r["file_id"], r["reason"]) for r in C.quarantine_report(files).collect()}
    assert got == {(2, "invalid_utf8"), (2, "superseded"), (4, "superseded"), (5, "invalid_utf8"),
                   (6, "empty"), (6, "hidden_name"), (7, "superseded"), (8, "redelivered")}


def test_store_merge_in_two_steps_equals_one(spark, files, tmp_path_factory):
    ordered = sorted(ROWS, key=lambda r: r[10])
    first = spark.createDataFrame(ordered[:5], C.CORPUS_FILE_SCHEMA)
    rest = spark.createDataFrame(ordered[5:], C.CORPUS_FILE_SCHEMA)
    store = DocumentStore(spark, str(tmp_path_factory.mktemp("store") / "docs"))
    store.merge(first)
    store.merge(rest)
    store.merge(rest)
    got = {r["path"]: r["text"] for r in store.documents().collect()}
    assert got == _expected()
    assert {r["path"] for r in store.quarantine().collect()} == {"labelled/reviews/pos/c.txt"}


def test_a_merge_leaves_other_buckets_alone(spark, files, tmp_path_factory):
    store = DocumentStore(spark, str(tmp_path_factory.mktemp("store") / "docs"))
    store.merge(files.limit(0))
    assert store.documents().count() == 0
    store.merge(files)
    before = store.bucket_folders()
    store.merge(spark.createDataFrame([_row(50, "a.txt", b"new text", 60)], C.CORPUS_FILE_SCHEMA))
    after = store.bucket_folders()
    assert before.keys() == after.keys() and sum(before[bucket] != after[bucket] for bucket in before) == 1
    got = {r["path"]: r["text"] for r in store.documents().collect()}
    assert got == _expected() | {"labelled/reviews/pos/a.txt": "new text"}
