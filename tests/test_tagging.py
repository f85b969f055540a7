"""Lexicon and weighted tagging on a tiny made-up model."""

import random
from collections import defaultdict

from lexiflow.operators.profile import split_sentences, tag_counts, tag_sentence, tag_weighted, tag_with_lexicon, weighted_tagger


def test_weighted_tagger_rules():
    lexicon = {"the": "det__art", "dog": "nounprop"}
    weights = {
        "bias": {"nounsg": 0.5, "verbpressg": 0.5},
        "i suffix arks": {},
        "i suffix rks": {"verbpressg": 2.0},
        "i-1 tag nounprop": {"nounsg": 1.0},
    }
    # 'the' and 'Dog' (lower-cased lookup) come from the lexicon; 'barks' by weights;
    # 'x' ties between nounsg and verbpressg and takes the first in code-point order.
    assert tag_sentence(["the", "Dog", "barks", "x"], lexicon, weights) == ["det__art", "nounprop", "verbpressg", "nounsg"]
    assert tag_sentence(["zz"], {}, {}) == ["misc"]


def test_lexicon_tags_and_zero_filled_counts(spark):
    docs = spark.createDataFrame([("p", "en", "The Dog barks."), ("q", "en", "")], "path string, lang string, text string")
    lexicon = spark.createDataFrame([("en", "the", "det__art"), ("en", "dog", "nounprop"), ("en", ".", "punc")],
                                    "lang string, token string, tag string")
    tagged = tag_with_lexicon(split_sentences(docs, ["path", "lang"]), lexicon)
    assert [r["tag"] for r in tagged.orderBy("pos").collect()] == ["det__art", "nounprop", "misc", "punc"]
    counts = {(r["path"], r["tag"]): r["n"] for r in tag_counts(docs, tagged, lexicon).collect()}
    assert counts[("p", "misc")] == 1 and counts[("q", "punc")] == 0
    assert len(counts) == 2 * 4


def test_tag_tables_give_the_tags_of_plain_dictionaries(spark):
    """Words and weights made up for the test, in two languages."""
    chooser = random.Random(8)
    words = ["".join(chooser.choices("abcé", k=chooser.randint(1, 4))) for _ in range(60)]
    lexicon = [(lang, word, chooser.choice("NVA")) for lang in ("en", "nl") for word in sorted(set(words))[::4]]
    features = {f"i word {word}" for word in words} | {f"i-1 tag {tag}" for tag in "NVA"} | {f"i suffix {word[-3:]}" for word in words} | {"bias"}
    weights = [(lang, feature, tag, round(chooser.uniform(-2, 2), 3)) for lang in ("en", "nl") for feature in sorted(features) for tag in chooser.sample("NVA", 2)]
    docs = [(str(i), "en" if i % 2 else "nl", " ".join(chooser.choices(words, k=9))) for i in range(40)] + [("x", "fr", "a b"), ("y", "en", "")]
    tagger = weighted_tagger(spark, spark.createDataFrame(lexicon, "lang string, token string, tag string"), spark.createDataFrame(weights, "lang string, feature string, tag string, weight double"))
    found = defaultdict(list)
    for row in tag_weighted(spark.createDataFrame(docs, "path string, lang string, text string"), ["path"], tagger).orderBy("path", "sentence", "pos").collect():
        found[row.path].append(row.tag)
    for path, lang, text in docs:
        table = defaultdict(dict)
        for of, feature, tag, weight in weights:
            if of == lang:
                table[feature][tag] = weight
        assert found[path] == tag_sentence(text.split(), {token: tag for of, token, tag in lexicon if of == lang}, table)
