import pyarrow as pa
from pyspark.sql import functions as F

from lexiflow.functions import text as T
from lexiflow.functions.text import clean_tokens, fold_text, ngrams
from lexiflow.operators.corpus_stats import strip_message_markup
from lexiflow.operators.profile import split_sentences


def _one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).collect()[0]["out"]


def test_clean_tokens_goldens(spark):
    cases = {
        "Don't e-mail the CAFÉ, 3rd floor!": ["dont", "email", "the", "cafe", "rd", "floor"],
        "one.two  a_b $5": ["onetwo", "ab"],
        "Straße ﬁn x² İ": ["straße", "fin", "x", "i"],
        "¿Qué? “sí”": ["¿que", "“si”"],
        "123 !!!": [],
        "a b\tc\r\nd": ["a", "b", "c", "d"],
        "": [],
    }
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", clean_tokens(F.col("t")).alias("tok"))
    got = {r["t"]: r["tok"] for r in rows.collect()}
    assert got == cases


def test_null_text_gives_no_tokens(spark):
    assert _one(spark, clean_tokens(F.col("t")), None) == []


def test_fold_text_is_idempotent():
    for s in ["CAFÉ ﬁn x²", "İstanbul", "Ǆemal", "naïve façade", "ß"]:
        once = fold_text(s)
        assert fold_text(once) == once
    assert fold_text("ß") == "ß"


def test_ngrams_orders_by_size_then_position(spark):
    out = _one(spark, ngrams(F.col("t"), 1, 3), ["a", "b", "c"], "t array<string>")
    assert out == ["a", "b", "c", "a b", "b c", "a b c"]
    short = _one(spark, ngrams(F.col("t"), 2, 3), ["a"], "t array<string>")
    assert short == []
    assert _one(spark, ngrams(F.col("t"), 1, 2), [], "t array<string>") == []


def test_strip_message_markup(spark):
    # Made-up forum post: header, quoted reply, signature.
    post = "From: x@y\nSubject: hi\n\nIn article <1> z wrote:\n> quoted\nreal line\nJohn writes: no\n\n-- \nsig"
    assert _one(spark, strip_message_markup(F.col("t")), post) == "real line\n"
    assert _one(spark, strip_message_markup(F.col("t")), "no blank line here") == ""
    assert _one(spark, strip_message_markup(F.col("t")), "h\r\n\r\nbody") == ""


def test_split_sentences_keeps_abbreviations(spark):
    df = spark.createDataFrame([("p", "Dr. Smith met Mr. X! Then e.g. this... ok?\n\nNew one")], "path string, text string")
    rows = split_sentences(df, ["path"]).orderBy("sentence", "pos").collect()
    sentences = {}
    for r in rows:
        sentences.setdefault(r["sentence"], []).append(r["token"])
    assert sentences[0] == ["Dr", ".", "Smith", "met", "Mr", ".", "X", "!"]
    assert sentences[1] == ["Then", "e", ".", "g", ".", "this", ".", ".", "."]
    assert sentences[2] == ["ok", "?"]
    assert sentences[3] == ["New", "one"]


def test_only_texts_beyond_ascii_go_through_python(spark, monkeypatch):
    """Of these, only texts with a character that becomes several do."""
    monkeypatch.setattr(T, "_fold_array", lambda column: F.concat(F.lit("python: "), column))
    texts = spark.createDataFrame([(1, "ABC 1"), (2, "É ½"), (3, None), (4, ""), (5, "É")], "id int, text string")
    assert {row.id: row.out for row in texts.select("id", T.normalize_text(F.col("text")).alias("out")).collect()} == {1: "abc 1", 2: "python: É ½", 3: None, 4: "", 5: "e"}


def test_characters_are_replaced_one_by_one_as_in_python(spark, monkeypatch):
    monkeypatch.setattr(T, "_fold_array", lambda column: F.when(column.isNotNull(), F.lit("python")))
    points = [point for point in range(1, T.FOLDED_BELOW) if not 0xD800 <= point < 0xE000]
    every = "".join(one for one in map(chr, points) if len(fold_text(one)) < 2 and one != "Σ")
    assert _one(spark, T.normalize_text(F.col("t")), every) == fold_text(every)


def test_texts_are_normalized_and_handed_on_a_few_at_a_time():
    parts = list(T._fold_array.func(iter([pa.array(["É"] * (T.FOLDED_AT_ONCE + 1)), pa.array([None, "Ö"])])))
    assert [part.to_pylist() for part in parts] == [["e"] * T.FOLDED_AT_ONCE, ["e"], [None, "o"]]


def test_stripping_deletes_marks_and_every_kind_of_digit(spark):
    every = "".join(chr(point) for point in range(1, 0x3300))
    [row] = spark.createDataFrame([(every,)], "text string").select(T.strip_punctuation_digits(F.col("text")).alias("out")).collect()
    assert row.out == "".join(one for one in every if one not in T.ASCII_PUNCTUATION and not one.isdigit())
