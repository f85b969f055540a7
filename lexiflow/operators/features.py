"""Term features and keyword scoring on the long ``(doc, term)`` table.

The working form is a long table: one row per document and distinct term with
its count ``tf``.  Every function takes ``by``: grouping columns that separate
independent training sets (for example ``fold``), so one job computes the
vocabulary, weights and scores of every fold at once.  Per-group scalars (the
document count N, class sizes) are small tables joined by broadcast; the
vocabulary itself stays distributed and is joined by whatever strategy AQE
picks from its measured size.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import DoubleType

from lexiflow.operators.ranking import row_number_by

_ALL = "_all"


def _with_group(df: DataFrame, by: list[str]) -> tuple[DataFrame, list[str]]:
    """Ensure a non-empty grouping: add a constant column when ``by`` is empty."""
    if by:
        return df, list(by)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def _drop_group(df: DataFrame, by: list[str]) -> DataFrame:
    return df.drop(_ALL) if _ALL in df.columns else df


def term_counts(analyzed: DataFrame, keys: list[str], terms: str = "terms") -> DataFrame:
    """``keys + (term, tf)``: occurrences of each term in each document.

    Documents without terms give no rows.  They are dropped after the outer
    explode: before it, Spark would analyze every text once more to find them.
    """
    exploded = analyzed.select(*keys, F.posexplode_outer(terms).alias("_place", "term")).where("_place is not null")
    return exploded.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))


def document_totals(docs: DataFrame, by: list[str]) -> DataFrame:
    """``by + (n_docs)``: the number of training documents of each group."""
    docs, g = _with_group(docs, by)
    return docs.groupBy(*g).agg(F.count(F.lit(1)).alias("n_docs"))


def vocabulary(
    counts: DataFrame, docs: DataFrame, by: list[str] | None = None, min_df: float = 1, with_ids: bool = True
) -> DataFrame:
    """``by + (term, term_id, df, idf)``: terms in at least ``min_df`` documents.

    ``counts`` are term counts of the training documents ``docs`` (one row per
    document).  ``min_df`` of 1 or more is a document count, below 1 a share of
    N.  ``idf = ln((1 + N) / (1 + df)) + 1``; ``term_id`` ranks terms in
    code-point order within each group.
    """
    by = list(by or [])
    counts_g, g = _with_group(counts, by)
    totals = F.broadcast(document_totals(docs, by))
    df = counts_g.groupBy(*g, "term").agg(F.count(F.lit(1)).alias("df")).join(totals, on=g)
    threshold = F.lit(float(min_df)) if min_df >= 1 else F.lit(float(min_df)) * F.col("n_docs")
    vocab = df.filter(F.col("df") >= threshold).withColumn(
        "idf", F.log((F.lit(1.0) + F.col("n_docs")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    )
    vocab = vocab.drop("n_docs")
    if with_ids:
        vocab = row_number_by(vocab, g, ["term"], "term_id")
    else:
        vocab = vocab.withColumn("term_id", F.lit(None).cast("long"))
    return _drop_group(vocab, by).select(*by, "term", "term_id", "df", "idf")


def tfidf(counts: DataFrame, vocab: DataFrame, by: list[str] | None = None, use_idf: bool = True) -> DataFrame:
    """``counts`` restricted to vocabulary terms, with ``weight = tf * idf`` (or ``tf``)."""
    by = list(by or [])
    kept = counts.join(vocab.select(*by, "term", "idf"), on=[*by, "term"], how="inner")
    weight = F.col("tf") * F.col("idf") if use_idf else F.col("tf").cast("double")
    return kept.withColumn("weight", weight).drop("idf")


def l2_normalize(weights: DataFrame, doc_keys: list[str], weight: str = "weight") -> DataFrame:
    """Divide each weight by the Euclidean norm of its document's weights."""
    per_doc = Window.partitionBy(*doc_keys)
    norm = F.sqrt(F.sum(F.col(weight) * F.col(weight)).over(per_doc))
    return weights.withColumn(weight, F.col(weight) / norm)


def class_sizes(docs: DataFrame, by: list[str], label: str) -> DataFrame:
    """``by + (label, n_c)`` document counts per class, empty documents included."""
    return docs.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n_c"))


def chi2_scores(
    scaled: DataFrame, docs: DataFrame, by: list[str] | None = None, label: str = "label_name"
) -> DataFrame:
    """``by + (term, chi2)``: chi-squared of each term's summed weight against class priors.

    With O_c the term's summed weight in class c, T = sum O_c, and
    E_c = T n_c / N, chi2 = sum_c (O_c - E_c)^2 / E_c over all classes, which
    equals N / T * sum_c O_c^2 / n_c - T and so needs only classes holding the
    term.  Negative rounding residue is floored at 0; a zero total gives null.
    """
    by = list(by or [])
    scaled_g, g = _with_group(scaled, by)
    docs_g, _ = _with_group(docs, by)
    observed = scaled_g.groupBy(*g, "term", label).agg(F.sum("weight").alias("o"))
    sizes = F.broadcast(class_sizes(docs_g, g, label))
    totals = F.broadcast(document_totals(docs_g, g).withColumnRenamed("n_docs", "n"))
    per_term = (
        observed.join(sizes, on=[*g, label])
        .groupBy(*g, "term")
        .agg(F.sum("o").alias("t"), F.sum(F.col("o") * F.col("o") / F.col("n_c")).alias("s"))
        .join(totals, on=g)
    )
    chi2 = F.try_divide(F.col("n") * F.col("s"), F.col("t")) - F.col("t")
    out = per_term.select(*g, "term", F.when(chi2 < 0, F.lit(0.0)).otherwise(chi2).alias("chi2"))
    return _drop_group(out, by)


def chi2_survival(chi2: float | None, dof: int | None) -> float | None:
    """Upper tail of the chi-squared distribution, Q(dof / 2, chi2 / 2).

    Closed forms: for even dof a Poisson sum, for odd dof erfc plus a finite
    series.  Null for a null score or dof < 1.
    """
    if chi2 is None or dof is None or dof < 1 or math.isnan(chi2):
        return None
    x = max(chi2, 0.0) / 2.0
    if dof % 2 == 0:
        total, term = 0.0, math.exp(-x)
        for j in range(dof // 2):
            if j > 0:
                term *= x / j
            total += term
        return min(total, 1.0)
    total = math.erfc(math.sqrt(x))
    if dof > 1:
        term = math.exp(-x) * math.sqrt(x) / math.gamma(1.5)
        for j in range(1, (dof - 1) // 2 + 1):
            if j > 1:
                term *= x / (j - 0.5)
            total += term
    return min(total, 1.0)


@F.pandas_udf(DoubleType())
def _chi2_survival_series(chi2: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(
        [chi2_survival(None if pd.isna(c) else float(c), None if pd.isna(d) else int(d)) for c, d in zip(chi2, dof)],
        dtype="float64",
    )


def chi2_p_values(scores: DataFrame, n_classes: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Add ``p_value`` with ``n_classes - 1`` degrees of freedom (null for one class).

    ``n_classes`` holds ``by + (n_classes)``.
    """
    by = list(by or [])
    scores_g, g = _with_group(scores, by)
    classes_g, _ = _with_group(n_classes, by)
    joined = scores_g.join(F.broadcast(classes_g.select(*g, "n_classes")), on=g)
    out = joined.withColumn("p_value", _chi2_survival_series(F.col("chi2"), F.col("n_classes") - 1)).drop(
        "n_classes"
    )
    return _drop_group(out, by)


def number_of_classes(docs: DataFrame, by: list[str] | None = None, label: str = "label_name") -> DataFrame:
    """``by + (n_classes)``: distinct classes among the training documents."""
    by = list(by or [])
    docs_g, g = _with_group(docs, by)
    return _drop_group(docs_g.groupBy(*g).agg(F.count_distinct(label).alias("n_classes")), by)


def class_term_counts(
    counts: DataFrame, vocab: DataFrame, classes: DataFrame, by: list[str] | None = None, label: str = "label_name"
) -> DataFrame:
    """``by + (term, label, n)``: raw occurrences per vocabulary term and class, zero-filled.

    ``classes`` lists ``by + (label)``: every class of each group.
    """
    by = list(by or [])
    summed = counts.groupBy(*by, "term", label).agg(F.sum("tf").alias("n"))
    vocab_g, g = _with_group(vocab.select(*by, "term"), by)
    classes_g, _ = _with_group(classes.select(*by, label), by)
    grid = vocab_g.join(F.broadcast(classes_g), on=g)
    grid = _drop_group(grid, by)
    return grid.join(summed, on=[*by, "term", label], how="left").select(
        *by, "term", label, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def top_terms(scores: DataFrame, n: int, by: list[str] | None = None) -> DataFrame:
    """Best ``n`` terms by chi2 (NaN and null dropped), ties to the earlier term; adds ``rank``."""
    by = list(by or [])
    valid = scores.filter(F.col("chi2").isNotNull() & ~F.isnan("chi2"))
    order = [F.col("chi2").desc(), F.col("term").asc()]
    if not by:
        top = valid.orderBy(*order).limit(n)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*by).orderBy(*order)
    return valid.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)


def nine_digits(x: Column) -> Column:
    """``x`` rounded to 9 significant digits (so float noise in sums ties)."""
    return F.format_string("%.8e", x).cast("double")


def top_terms_with_ties(scores: DataFrame, n: int, by: list[str] | None = None) -> DataFrame:
    """Top ``n`` terms plus every term tied with the n-th score (9 significant digits)."""
    by = list(by or [])
    valid = scores.filter(F.col("chi2").isNotNull() & ~F.isnan("chi2")).withColumn("_key", nine_digits(F.col("chi2")))
    ranked = top_terms(scores, n, by)
    cutoff = ranked.filter(F.col("rank") == F.lit(n)).select(*by, nine_digits(F.col("chi2")).alias("_cut"))
    valid_g, g = _with_group(valid, by)
    cutoff_g, _ = _with_group(cutoff, by)
    joined = valid_g.join(F.broadcast(cutoff_g), on=g, how="left")
    kept = joined.filter(F.col("_cut").isNull() | (F.col("_key") >= F.col("_cut")))
    return _drop_group(kept.drop("_key", "_cut"), by)


def select_at_most_k(scores: DataFrame, k: int | None, by: list[str] | None = None) -> DataFrame:
    """Keep the ``k`` best terms; ties favour the later term; null, negative or large k keeps all."""
    by = list(by or [])
    if k is None or k < 0:
        return scores
    order = [F.col("chi2").desc_nulls_last(), F.col("term").desc()]
    if not by:
        return scores.orderBy(*order).limit(k)
    w = Window.partitionBy(*by).orderBy(*order)
    return scores.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")
