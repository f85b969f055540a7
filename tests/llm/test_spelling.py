"""Spelling variants against a comparison of each two words."""

import random
from collections import Counter
from functools import cache

from lexiflow.llm.spelling import Acceptor, ascii_lower, spelling_variants


@cache
def one_edit_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts, ratio):
    near = {word: [other for other in counts if one_edit_apart(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= ratio * counts[word]:
            form[word] = best
    rows = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows[word] = (form.get(word), root, n, len(near[word]), counts[form[word]] if word in form else None)
    return rows


def test_acceptor_pairs_equal_comparison_of_each_two_words():
    rng = random.Random(3)
    for letters, longest in (("a", 12), ("ab", 7), ("abé", 5)):
        words = sorted({"".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(60)})
        pairs = [tuple(sorted(pair)) for pair in Acceptor(words).near_pairs()]
        assert len(pairs) == len(set(pairs))
        assert set(pairs) == {(a, b) for a in words for b in words if a < b and one_edit_apart(a, b)}


def test_acceptor_shares_endings_and_takes_long_words():
    assert len(Acceptor(["tapping", "topping"]).arcs) == 8
    long = "ab" * 50_000
    assert list(Acceptor(sorted([long, "x" + long])).near_pairs()) == [("x" + long, long)]


def test_variants_equal_brute_force(spark):
    rng = random.Random(5)
    made = ["".join(rng.choices("abÉé", k=rng.randint(3, 6))) for _ in range(150)]
    # Made up for the test: words without meaning, odd characters, nulls and repeated rows.
    texts = [" ".join(rng.choices(made, weights=[1.4**-i for i in range(150)], k=80)) for _ in range(40)]
    texts += ["xyzz " * 2 + "xyzzy " * 7 + "xyzzyx " * 30]
    texts += [None, "", "ABBA-abba×abba 12", "a" * 3000, "a" * 3000, "a" * 2999 + " " + "a" * 2999, texts[0]]
    docs = spark.createDataFrame([(i, text, "noise", 1) for i, text in enumerate(texts)], "doc_id int, text string, word string, n int")
    counts = Counter()
    for text in texts:
        run = ""
        for letter in ascii_lower(text or "") + " ":
            if "a" <= letter <= "z" or "À" <= letter <= "ÿ":
                run += letter
            else:
                counts[run] += len(run) >= 3
                run = ""
    counts = {word: n for word, n in counts.items() if n >= 2}
    for state_words in (10, 1000):
        found = spelling_variants(docs, min_length=3, min_count=2, form_ratio=3, state_words=state_words).collect()
        assert {row.word: tuple(row)[1:] for row in found} == expected(counts, 3)
        assert len(found) == len(counts)
    assert any(row.root != (row.form or row.word) for row in found)


def test_no_words_give_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id int, text string")).isEmpty()
    assert spelling_variants(spark.createDataFrame([(1, None)], "doc_id int, text string")).isEmpty()
