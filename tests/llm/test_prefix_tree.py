"""The tree of shared beginnings against a tree built turn by turn."""

import hashlib
import random

import pytest

from lexiflow.llm import prefix_tree as trees
from lexiflow.llm.prefix_tree import Product, prefix_tree, turn_product

TURN = "conv_id bigint, turn int, role string, text string, depth int"
BRANCH = "conv_id bigint, base_id bigint, head int"


def expected(turns, branches):
    own = {}
    for conv_id, turn, role, text, _ in turns:
        if conv_id is not None:
            own.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv_id: [turn[2:] for turn in sorted(rows)] for conv_id, rows in own.items()}
    whole = dict(own)
    for conv_id, base_id, head in branches:
        whole[conv_id] = own.get(conv_id, []) if base_id is None else own.get(base_id, [])[:head] + own.get(conv_id, [])[head:]
    members = {}
    for conv_id, sequence in whole.items():
        for depth in range(len(sequence) + 1):
            members.setdefault(tuple(sequence[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [leaf for leaf in below if not any(other[:-1] == leaf for other in below if other)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        ends = ",".join(str(conv_id) for conv_id in sorted(ids) if len(whole[conv_id]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def made_up_turns():
    """Turns made up for the test, with nulls, ties, repeated rows and one conversation that spans many tasks."""
    rng = random.Random(4)
    turns = [(c, t, rng.choice(["user", None]), rng.choice(["", "a", "bé", "ccc", None]), 9) for c in range(60) for t in range(rng.randint(1, 5))]
    turns += [(70, t, "user", f"turn {t % 3}", 9) for t in range(150)] + [(71, t, "user", f"turn {t % 3}", 9) for t in range(140)]
    return turns + [(80, None, "b", "x", 9), (80, None, "a", "x", 9), (80, 1, "a", "x", 9), (80, 1, "a", "x", 9), (None, 1, "a", "x", 9)]


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_tree_equals_tree_of_whole_texts(spark, fixed_partitions):
    turns = made_up_turns()
    branches = [(c, c - c % 10, c % 4) for c in range(0, 60, 2)] + [(71, 70, 130), (80, 999, 1), (90, 70, 2), (91, 999, 3), (3, None, 2), (72, 71, 0)]
    found = prefix_tree(spark.createDataFrame(turns, TURN), spark.createDataFrame(branches, BRANCH))
    assert sorted(map(tuple, found.collect()), key=lambda row: row[:2]) == expected(turns, branches)


def test_no_turns_give_no_nodes(spark):
    assert prefix_tree(spark.createDataFrame([], TURN), spark.createDataFrame([], BRANCH)).isEmpty()


def test_products_compose():
    one, two, three = (turn_product("user", text) for text in ("a", "bb", ""))
    whole = one.followed_by(two, 7).followed_by(three, 7)
    assert whole == one.followed_by(two.followed_by(three, 7), 7)
    assert whole.after(one, 7) == two.followed_by(three, 7)
    assert whole.after(whole, 7) == Product() and whole.chars == 3
    assert turn_product("a", "bc").value != turn_product("ab", "c").value


def test_equal_fingerprints_of_different_texts_are_noticed(spark, monkeypatch):
    turns = spark.createDataFrame([(1, 0, "user", "one", 0), (2, 0, "user", "two", 0), (3, 0, "user", "one", 0)], TURN)
    branches = spark.createDataFrame([], BRANCH)
    for product, alike in ((turn_product, True), (lambda role, text: Product(5, 1, len(text)), False)):
        monkeypatch.setattr(trees, "turn_product", product)
        numbered, texts = trees.numbered_turns(turns, 7)
        places = trees._places(numbered, branches, 7)
        assert trees._alike(places, trees._nodes(places), texts) == alike
