"""Toxicity scores from boosted trees over a few dense features.

A lexicon of word stems that mark toxic texts is learned from labelled rows.
Each text is then described by how dense the lexicon's words are, how close they
stand to words that address the reader, and by capitals, punctuation and
disguised spellings.  Gradient-boosted trees turn the features into a score and
isotonic regression into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lexiflow.llm.common import slices, stored
from lexiflow.session import read_table

MAX_TRAINING_ROWS = 20_000
STEM_LENGTHS = (4, 5)
NEAR_WORDS = 5
FEATURES = ("strong_density", "strong_words", "strong_kinds", "mean_weight", "top_weight", "addressed", "capitals", "punctuation", "disguised", "length")
#: Words that address the reader, in English, German, French, Spanish and Dutch.
_ADDRESS = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta tes vous votre vos tú ti tuyo usted ustedes vosotros jij je jou jouw jullie".split())
_WORDS = re.compile(r"[^\W_]+")
#: Signs inside a word, as in "id1ot" or "i.d.i.o.t".
_INNER_SIGNS = re.compile(r"(?<=[^\W\d_])[@$!|*0134578._\-]+(?=[^\W\d_])")
_CAPITALS = bytes(range(65, 91))
_PLAIN = str.maketrans("@$!|0134578", "asiloieastb")


def stems_of(text: str | None) -> Counter:
    """Stems of the words of a text: whole short words and the first letters of longer ones."""
    counts: Counter = Counter()
    for word, times in Counter(_WORDS.findall((text or "").lower())).items():
        for length in STEM_LENGTHS:
            counts[word[:length]] += times
    return counts


def stem_counts(sample: DataFrame) -> DataFrame:
    """Labelled texts that hold each stem: ``stem``, ``fold``, ``toxic``, ``texts``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            seen: Counter = Counter()
            for text, fold, toxic in zip(*(batch[name].to_pylist() for name in ("text", "fold", "toxic"))):
                seen.update((stem, fold, toxic) for stem in stems_of(text))
            columns = list(zip(*seen)) or [(), (), ()]
            kinds = (pa.string(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns, kinds), pa.array(seen.values(), pa.int64())], ["stem", "fold", "toxic", "texts"])

    counted = sample.select("text", "fold", "toxic").mapInArrow(run, "stem string, fold int, toxic int, texts bigint")
    return counted.groupBy("stem", "fold", "toxic").agg(F.sum("texts").alias("texts"))


def learn_lexicon(counts: DataFrame, sizes: dict[tuple[int, int], int], folds: Iterable[int], min_texts: int = 3) -> dict[str, float]:
    """Stems that are much more frequent in toxic texts of ``folds``, with their log odds.

    The bound on labelled rows bounds the lexicon.
    """
    folds = list(folds)
    total = [sum(size for (fold, toxic), size in sizes.items() if toxic == label and fold in folds) for label in (0, 1)]
    here = counts.where(F.col("fold").isin(folds)).groupBy("stem").agg(
        *[F.sum(F.when(F.col("toxic") == label, F.col("texts")).otherwise(0)).alias(f"n{label}") for label in (0, 1)]
    )
    odds = F.log((F.col("n1") + 0.5) / (total[1] + 1)) - F.log((F.col("n0") + 0.5) / (total[0] + 1))
    strong = here.where(F.col("n1") >= min_texts).withColumn("weight", odds).where("weight > 1.5")
    return {row.stem: row.weight for row in strong.select("stem", "weight").collect()}


def _weight(word: str, lexicon: dict[str, float]) -> float:
    """Log odds of a word's stem; 0 for a word that marks nothing."""
    return max(lexicon.get(word[:4], 0.0), lexicon.get(word[:5], 0.0))


def _disguised_words(text: str) -> list[str]:
    """Words with signs inside, with the signs removed or read as the letters they look like."""
    tokens, end = [], 0
    for sign in _INNER_SIGNS.finditer(text):
        if sign.start() >= end:
            start = max(text.rfind(" ", 0, sign.start()), text.rfind("\n", 0, sign.start())) + 1
            stops = [stop for stop in (text.find(" ", sign.end()), text.find("\n", sign.end())) if stop >= 0]
            end = min(stops, default=len(text))
            tokens.append(re.sub(r"[.\-*_]", "", text[start:end].lower().translate(_PLAIN)))
    return tokens


def features_of(text: str | None, lexicon: dict[str, float]) -> tuple[float, ...]:
    """The values of FEATURES for one text; all zero for a null or empty one."""
    text = text or ""
    words = _WORDS.findall(text.lower())
    if not words:
        return (0.0,) * len(FEATURES)
    weights = {word: weight for word in set(words) if (weight := _weight(word, lexicon))}
    strong = [place for place, word in enumerate(words) if word in weights] if weights else []
    addressed = sum(not _ADDRESS.isdisjoint(words[max(0, place - NEAR_WORDS) : place + NEAR_WORDS + 1]) for place in strong)
    disguised = _disguised_words(text)
    values = [weights[words[place]] for place in strong] + [weight for word in disguised if (weight := _weight(word, lexicon))]
    octets = text.encode("utf-8", "replace")
    return (
        len(values) / len(words),
        float(len(values)),
        float(len(weights)),
        sum(values) / len(words),
        max(values, default=0.0),
        addressed / len(words),
        1 - len(octets.translate(None, _CAPITALS)) / len(octets),
        (text.count("!") + text.count("?") + text.count("*")) / len(text),
        len(disguised) / len(words),
        float(np.log1p(len(words))),
    )


def _with_features(docs: DataFrame, lexicons: list[dict[str, float]], fold: Column) -> DataFrame:
    """``docs`` (all but ``text``) with one column per feature, by the lexicon that ``fold`` numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicons)
    kept = [name for name in docs.columns if name != "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = [features_of(text.as_py(), shared.value[number]) for text, number in zip(batch["text"], batch["_lexicon"].to_pylist())]
            columns = [batch[name] for name in kept] + [pa.array(column, pa.float64()) for column in zip(*values)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, *FEATURES])

    schema = StructType([*[docs.schema[name] for name in kept], *[StructField(name, DoubleType()) for name in FEATURES]])
    described = docs.withColumn("_lexicon", fold.cast("int")).mapInArrow(run, schema)
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(described)


class ToxicityModel:
    """A lexicon, trees and a calibration curve; or a constant score where the labels had one class only."""

    def __init__(self, lexicon: dict[str, float], trees, curve, constant: float = 0.0) -> None:
        self.lexicon, self.trees, self.curve, self.constant = lexicon, trees, curve, constant

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` without ``text``, with ``score``: the probability that a text is toxic."""
        if self.trees is None:
            return docs.drop("text").withColumn("score", F.lit(float(self.constant)))
        others = F.struct(*[docs[name] for name in docs.columns if name != "text"]).alias("row")
        raw = _raw_scores(self.trees, _with_features(docs.select(others, "text"), [self.lexicon], F.lit(0)))
        return self.curve.transform(raw).select("row.*", F.least(F.lit(1.0), F.greatest(F.lit(0.0), "prediction")).alias("score"))


def _raw_scores(trees, described: DataFrame) -> DataFrame:
    return trees.transform(described).withColumn("raw", vector_to_array("probability")[1]).drop("prediction", "features", "rawPrediction", "probability")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit a model on the texts of ``docs`` that ``labels`` marks (``doc_id``, ``toxic``).

    Uses at most ``max_rows`` labelled rows, chosen by a hash of their id; rows
    without a label or id are left out, and an id labelled twice counts as toxic
    if any label says so.  Texts are described by a lexicon learned from the
    other half of the rows, so the trees see honest features.
    """
    marks = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).dropna()
    marks = marks.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    place = F.pmod(F.xxhash64(F.lit("fold"), F.col("doc_id")), F.lit(8))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").select(
        "text", "toxic", (place % 2).cast("int").alias("fold"), (place >= 6).alias("calibrates")
    )
    sample = stored(sample, "labelled-texts")
    sizes = {(row.fold, row.toxic): row["count"] for row in sample.groupBy("fold", "toxic").count().collect()}
    toxic, clean = (sum(size for (_, label), size in sizes.items() if label == wanted) for wanted in (1, 0))
    if not toxic or not clean:
        return ToxicityModel({}, None, None, float(bool(toxic)))
    counts = stored(stem_counts(sample), "stem-counts")
    lexicons = [learn_lexicon(counts, sizes, [1]), learn_lexicon(counts, sizes, [0])]
    described = stored(_with_features(sample, lexicons, F.col("fold")).coalesce(8), "toxicity-features")
    parts = {row.calibrates: row.kinds for row in described.groupBy("calibrates").agg(F.count_distinct("toxic").alias("kinds")).collect()}
    split = parts.get(True) == 2 and parts.get(False) == 2
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=7).fit(described.where("not calibrates") if split else described)
    raw = _raw_scores(trees, described.where("calibrates") if split else described)
    curve = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(raw.withColumn("toxic", F.col("toxic").cast("double")))
    return ToxicityModel(learn_lexicon(counts, sizes, [0, 1]), trees, curve)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids whose labels are never learned from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = fit_toxicity(docs, labels).score(docs)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
