"""Corpus cleaning and corpus-level statistics.

Everything here is a projection or a grouped aggregate.  Distinct counts over
a whole class group by the distinct key first and then by the class, so a class
holding a third of the corpus still spreads over many tasks; size estimates use HyperLogLog++ and
percentiles the Greenwald-Khanna sketch, both merged map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lexiflow.functions.text import ngrams

# Markers of quoted replies in forum posts: attribution phrases anywhere in a
# line, or these line starts.
QUOTE_LINE = r"writes in|writes:|wrote:|says:|said:|^In article|^Quoted from|^\||^>"
# A signature separator: a line that is empty or only dashes once spaces are stripped.
SIGNATURE_LINE = r"(?U)^\s*-*\s*$"


def filter_classes(docs: DataFrame, classes: list[str], label: str = "label_name") -> DataFrame:
    """Documents whose class equals one of ``classes`` exactly (case, spaces, accents)."""
    return docs.filter(F.col(label).isin(list(classes)))


def strip_message_markup(text: Column) -> Column:
    """Remove a message header, a trailing signature block and quoted lines.

    1. Keep what follows the first blank line (two newlines); nothing if none.
    2. Strip the ends, split into lines, and find the last line that is empty
       or only dashes; if it is not the first line, keep the lines before it,
       otherwise keep the text of step 1.
    3. Drop lines with attribution phrases or starting with a quote marker.
    """
    cut = F.instr(text, "\n\n")
    body = F.when(cut > 0, F.substr(text, cut + F.lit(2))).otherwise(F.lit(""))
    stripped = F.regexp_replace(body, r"(?U)^\s+|\s+$", "")
    lines = F.split(stripped, "\n")
    marks = F.transform(lines, lambda line: line.rlike(SIGNATURE_LINE))
    from_end = F.array_position(F.reverse(marks), F.lit(True))
    last = F.size(lines) - from_end
    without_footer = F.when((from_end > 0) & (last > 0), F.array_join(F.slice(lines, F.lit(1), last), "\n")).otherwise(body)
    kept = F.filter(F.split(without_footer, "\n"), lambda line: ~line.rlike(QUOTE_LINE))
    return F.array_join(kept, "\n")


def token_type_counts(tokens: Column) -> tuple[Column, Column]:
    """Number of tokens and of distinct tokens of a token array."""
    return F.size(tokens).cast("long"), F.size(F.array_distinct(tokens)).cast("long")


def corpus_statistics(tokenized: DataFrame, label: str = "label_name") -> DataFrame:
    """Per corpus and class: documents, empty documents, tokens, distinct tokens, mean length.

    All follow from the occurrences of each token, so every text is tokenized
    once.  A document counts at its first token; an empty one has a null token.
    """
    tokens = tokenized.select("corpus", label, F.posexplode_outer("tokens").alias("_place", "token"))
    per_token = tokens.groupBy("corpus", label, "token").agg(
        F.count("_place").alias("_n"), F.count_if(F.coalesce("_place", F.lit(0)) == 0).alias("_docs")
    )
    return per_token.groupBy("corpus", label).agg(
        F.sum("_docs").alias("n_docs"),
        F.coalesce(F.sum(F.when(F.col("token").isNull(), F.col("_docs"))), F.lit(0)).alias("n_empty"),
        F.sum("_n").alias("n_tokens"),
        F.count("token").alias("n_terms"),
        (F.sum("_n") / F.sum("_docs")).alias("mean_tokens"),
    )


def duplicate_texts(docs: DataFrame, label: str = "label_name") -> DataFrame:
    """Per corpus, every text held by two or more documents, with document and class counts."""
    return (
        docs.select("corpus", label, F.md5(F.encode("text", "UTF-8")).alias("text_md5"))
        .groupBy("corpus", "text_md5")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.count_distinct(label).alias("n_classes"))
        .filter(F.col("n_docs") >= 2)
    )


def vocabulary_size_estimate(tokenized: DataFrame, sizes: tuple[int, ...] = (1, 2, 3), rsd: float = 0.01) -> DataFrame:
    """Approximate distinct n-grams per corpus and n (HyperLogLog++, relative sd ``rsd``)."""
    grams = F.array(*[F.struct(F.lit(n).alias("n"), ngrams(F.col("tokens"), n, n).alias("g")) for n in sizes])
    exploded = tokenized.select("corpus", F.explode(grams).alias("_x")).select(
        "corpus", F.col("_x.n").alias("n"), F.explode("_x.g").alias("term")
    )
    return exploded.groupBy("corpus", "n").agg(F.approx_count_distinct("term", rsd).alias("n_distinct"))


def document_length_quantiles(
    tokenized: DataFrame, label: str = "label_name", qs: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate quantiles of tokens per document, per corpus and class (rank error 1e-4)."""
    lengths = tokenized.select("corpus", label, F.size("tokens").alias("n"))
    quantiles = lengths.groupBy("corpus", label).agg(
        F.percentile_approx("n", list(qs), 10_000).alias("_v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return quantiles.select("corpus", label, F.explode(pairs).alias("_p")).select(
        "corpus", label, F.col("_p.q").alias("q"), F.col("_p.value").cast("long").alias("value")
    )
