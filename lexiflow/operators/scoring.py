"""Scoring documents with saved linear models.

A saved model is three tables: settings (``models``), one row per classifier
and vocabulary term with its IDF and coefficient plus one intercept row per
classifier (``model_weights``), and class names (``model_classes``).

Scoring is a chain of joins and grouped sums over the long term table:
documents are analyzed with the model's settings, counted, restricted to the
model's vocabulary (terms outside it vanish before length scaling), weighted
by IDF, scaled to unit length, joined to the non-zero coefficients and summed
per document and classifier.  The classifier list of the model (a handful of
rows) joins every document by an equi-join on the model id, so documents with
no known term still get intercept-only scores.  The decision rule (sign, max,
or pairwise vote) runs as higher-order functions on that short list.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window, functions as F

from lexiflow.operators.analysis import AnalysisSettings, LanguageResources, count_analyzed
from lexiflow.operators.features import l2_normalize, nine_digits, term_counts
from lexiflow.session import broadcast_if_small


@dataclass
class SavedModel:
    """One saved model: its settings row and its weight and class tables."""

    model_id: int
    corpus: str
    lang: str
    settings: AnalysisSettings
    use_idf: bool
    rule: str
    weights: DataFrame
    classes: DataFrame

    @classmethod
    def load(cls, models: DataFrame, weights: DataFrame, classes: DataFrame, model_id: int) -> "SavedModel":
        rows = models.filter(F.col("model_id") == F.lit(model_id)).collect()
        if len(rows) != 1:
            raise ValueError(f"model {model_id} not found (or not unique) in the models table")
        r = rows[0]
        if r["rule"] not in ("sign", "max", "vote"):
            raise ValueError(f"model {model_id} has unknown rule {r['rule']!r}")
        return cls(
            model_id=int(r["model_id"]),
            corpus=r["corpus"],
            lang=r["lang"],
            settings=AnalysisSettings(bool(r["stemmed"]), bool(r["stop_words"]), int(r["ngram_lo"]), int(r["ngram_hi"])),
            use_idf=bool(r["use_idf"]),
            rule=r["rule"],
            weights=weights.filter(F.col("model_id") == F.lit(model_id)),
            classes=classes.filter(F.col("model_id") == F.lit(model_id)),
        )

    def vocabulary(self) -> DataFrame:
        """``(term, idf)``: the model's whole vocabulary, zero-coefficient terms included."""
        return self.weights.filter(F.col("term").isNotNull()).groupBy("term").agg(F.max("idf").alias("idf"))

    def coefficients(self) -> DataFrame:
        """``(class_id, other_id, term, coef)`` of non-zero coefficients."""
        return self.weights.filter(F.col("term").isNotNull() & (F.col("coef") != 0)).select(
            "class_id", "other_id", "term", "coef"
        )

    def classifiers(self) -> DataFrame:
        """One row: ``model_id`` and the array of ``(class_id, other_id, b)`` of every classifier."""
        return (
            self.weights.filter(F.col("term").isNull())
            .groupBy("model_id")
            .agg(
                F.array_sort(
                    F.collect_list(F.struct(F.col("class_id"), F.col("other_id"), F.col("coef").alias("b")))
                ).alias("classifiers")
            )
        )

    def intercepts(self) -> list[Row]:
        """``(class_id, other_id, coef)`` of the intercept of every classifier, in their order."""
        rows = self.weights.filter(F.col("term").isNull()).select("class_id", "other_id", "coef").collect()
        return sorted(rows, key=lambda row: (row.class_id, row.other_id is not None, row.other_id))

    def coefficient_arrays(self, classifiers: list[tuple]) -> DataFrame:
        """``(model_id, term, idf, coefs)``: one row per vocabulary term, with a coefficient for each of ``classifiers``."""
        same = lambda class_id, other_id: (F.col("class_id") == class_id) & F.col("other_id").eqNullSafe(F.lit(other_id))
        coefs = F.array(*[F.max(F.when(same(class_id, other_id), F.col("coef"))) for class_id, other_id, _ in classifiers])
        idf = F.coalesce(F.max("idf"), F.lit(1.0)) if self.use_idf else F.lit(1.0)
        return self.weights.filter(F.col("term").isNotNull()).groupBy("model_id", "term").agg(idf.alias("idf"), coefs.alias("coefs"))

    def class_ids(self) -> DataFrame:
        """Every class id named by a classifier, with its label (the id as text without names)."""
        ids = self.weights.select("model_id", F.col("class_id").alias("id")).unionByName(
            self.weights.filter(F.col("other_id").isNotNull()).select("model_id", F.col("other_id").alias("id"))
        ).distinct()
        return decode_ids(ids, self.classes)


def decode_ids(ids: DataFrame, classes: DataFrame) -> DataFrame:
    """``(model_id, id, label)``: class name, or the id in decimal when the model has none."""
    names = classes.select("model_id", F.col("class_id").alias("id"), "class_name").dropDuplicates(["model_id", "id"])
    return ids.join(F.broadcast(names), on=["model_id", "id"], how="left").select(
        "model_id", F.col("id").cast("int").alias("id"), F.coalesce(F.col("class_name"), F.col("id").cast("string")).alias("label")
    )


def decide(rule: str, scores: Column) -> Column:
    """Predicted class id from an array of ``(class_id, other_id, score)``."""
    if rule == "sign":
        first = F.element_at(scores, 1)
        return F.when(first["score"] > 0, F.lit(1)).otherwise(F.lit(0))
    if rule == "max":
        return F.array_min(F.transform(scores, lambda s: F.struct((-s["score"]).alias("k"), s["class_id"].alias("c"))))["c"]
    votes = F.transform(scores, lambda s: F.when(s["score"] > 0, s["class_id"]).otherwise(s["other_id"]))
    classes = F.array_distinct(F.concat(F.transform(scores, lambda s: s["class_id"]), F.transform(scores, lambda s: s["other_id"])))
    tallies = F.transform(classes, lambda c: F.struct((-F.size(F.filter(votes, lambda v: v == c))).alias("k"), c.alias("c")))
    return F.array_min(tallies)["c"]


def score_documents(docs: DataFrame, model: SavedModel, resources: LanguageResources, keys: list[str] | None = None) -> DataFrame:
    """``scores`` (per classifier) and ``class_id`` (the decision) of one model for every document.

    ``docs`` need ``path`` and ``text``; ``keys`` are the columns kept (default:
    all but text).
    """
    keys = keys or [c for c in docs.columns if c != "text"]
    of_corpus = docs.select(*keys, "text", F.lit(model.corpus).alias("_corpus"))
    return score_with_models(of_corpus, [model], resources, keys, "_corpus")


def score_with_models(docs: DataFrame, models: list[SavedModel], resources: LanguageResources, keys: list[str], corpus: str = "corpus") -> DataFrame:
    """``model_id``, ``keys``, ``scores`` and ``class_id`` of every document under every model of its corpus.

    Texts are analyzed once for all models that share a language and analysis
    settings, and each analyzed text is read once: its terms meet the models'
    vocabularies and are summed up per document in a single chain.
    """
    alike: dict[tuple, list[SavedModel]] = {}
    for model in models:
        alike.setdefault((model.settings, model.lang), []).append(model)
    return reduce(DataFrame.unionByName, [_score_alike(docs, group, resources, keys, corpus) for group in alike.values()])


def _score_alike(docs: DataFrame, models: list[SavedModel], resources: LanguageResources, keys: list[str], corpus: str) -> DataFrame:
    ends = {model.model_id: [tuple(row) for row in model.intercepts()] for model in models}
    about = docs.sparkSession.createDataFrame(
        [(model.model_id, model.corpus, model.rule, ends[model.model_id]) for model in models],
        "model_id bigint, _of string, rule string, classifiers array<struct<class_id:int,other_id:int,b:double>>",
    )
    vocabulary = reduce(DataFrame.unionByName, [model.coefficient_arrays(ends[model.model_id]) for model in models])
    mine = docs.where(F.col(corpus).isin(sorted({model.corpus for model in models}))).select(*keys, F.col(corpus).alias("_of"), "text")
    counts = count_analyzed(mine, models[0].settings, resources, keys=["_of", *keys], lang=models[0].lang)
    known = counts.join(F.broadcast(about.select("_of", "model_id")), on="_of").join(broadcast_if_small(vocabulary), on=["model_id", "term"], how="left")
    weight = F.col("tf") * F.col("idf")
    dots = [F.sum(weight * F.get("coefs", F.lit(place))) for place in range(max(map(len, ends.values())))]
    summed = known.groupBy("model_id", *keys).agg(F.sqrt(F.sum(weight * weight)).alias("norm"), F.array(*dots).alias("dots"))
    score = lambda end, place: end["b"] + F.coalesce(F.try_divide(F.get("dots", place), F.col("norm")), F.lit(0.0))
    scores = F.transform("classifiers", lambda end, place: F.struct(end["class_id"].alias("class_id"), end["other_id"].alias("other_id"), score(end, place).alias("score")))
    scored = summed.join(F.broadcast(about.drop("_of")), on="model_id").withColumn("scores", scores)
    decision = F.coalesce(*[F.when(F.col("rule") == rule, decide(rule, F.col("scores"))) for rule in sorted({model.rule for model in models})])
    return scored.select("model_id", *keys, "scores", decision.cast("int").alias("class_id"))


def known_terms(analyzed: DataFrame, model: SavedModel) -> DataFrame:
    """``path``, ``term``, ``tf`` and unit-length ``weight`` of the terms that the model knows."""
    counts = term_counts(analyzed.select("path", "terms"), ["path"])
    vocab = broadcast_if_small(model.vocabulary())
    kept = counts.join(vocab, on="term", how="inner")
    weight = F.col("tf") * F.coalesce(F.col("idf"), F.lit(1.0)) if model.use_idf else F.col("tf").cast("double")
    return l2_normalize(kept.withColumn("weight", weight), ["path"])


def score_analyzed(analyzed: DataFrame, known: DataFrame, model: SavedModel) -> DataFrame:
    """Scores and decision for analyzed documents and their :func:`known_terms`."""
    coefs = broadcast_if_small(model.coefficients())
    dots = (
        known.join(coefs, on="term")
        .groupBy("path", "class_id", "other_id")
        .agg(F.sum(F.col("weight") * F.col("coef")).alias("dot"))
        .groupBy("path")
        .agg(F.collect_list(F.struct("class_id", "other_id", "dot")).alias("dots"))
    )
    base = analyzed.drop("terms").withColumn("model_id", F.lit(model.model_id).cast("long"))
    with_clf = base.join(F.broadcast(model.classifiers()), on="model_id", how="inner")
    with_dots = with_clf.join(dots, on="path", how="left")
    scores = F.transform(
        "classifiers",
        lambda c: F.struct(
            c["class_id"].alias("class_id"),
            c["other_id"].alias("other_id"),
            (
                c["b"]
                + F.aggregate(
                    F.filter(
                        F.coalesce(F.col("dots"), F.array().cast("array<struct<class_id:int,other_id:int,dot:double>>")),
                        lambda d: (d["class_id"] == c["class_id"]) & d["other_id"].eqNullSafe(c["other_id"]),
                    ),
                    F.lit(0.0),
                    lambda acc, d: acc + d["dot"],
                )
            ).alias("score"),
        ),
    )
    scored = with_dots.withColumn("scores", scores)
    return scored.withColumn("class_id", decide(model.rule, F.col("scores")).cast("int")).drop("classifiers", "dots")


def supporting_terms(known: DataFrame, scored: DataFrame, model: SavedModel, n: int) -> DataFrame:
    """The ``n`` terms of each document that spoke most for its predicted class.

    A term's contribution is its weight times the coefficients in favour of the
    class, less those against it.  Returns ``path``, ``rank``, ``term`` and
    ``contribution``; terms that did not speak for the class are left out.
    """
    coefs = model.coefficients()
    against = coefs.where("other_id is not null").select(F.col("other_id").alias("class_id"), "term", (-F.col("coef")).alias("coef"))
    effects = coefs.select("class_id", "term", "coef").unionByName(against).groupBy("class_id", "term").agg(F.sum("coef").alias("effect"))
    joined = known.join(scored.select("path", "class_id"), on="path").join(broadcast_if_small(effects), on=["class_id", "term"])
    found = joined.select("path", "term", (F.col("weight") * F.col("effect")).alias("contribution")).where("contribution > 0")
    order = Window.partitionBy("path").orderBy(nine_digits(F.col("contribution")).desc(), "term")
    return found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
