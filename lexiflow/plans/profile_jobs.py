"""Document profiling jobs: readability, part of speech, lexical richness, feature sheets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiflow.functions.text import clean_tokens
from lexiflow.operators import profile as P
from lexiflow.plans.corpus_jobs import all_documents, labelled
from lexiflow.session import materialize, new_scratch_dir, read_table
from lexiflow.sources import sheets as SH

COUNT_COLUMNS = ["char_count", "lexicon_count", "sentence_count", "syllable_count"]
RATIO_COLUMNS = ["avg_letter_per_word", "avg_sentence_length", "avg_syllables_per_word", "avg_sentence_per_word"]
SCORE_COLUMNS = [
    "flesch_reading_ease",
    "smog_index",
    "flesch_kincaid_grade",
    "coleman_liau_index",
    "automated_readability_index",
    "dale_chall_readability_score",
    "gunning_fog",
]


def _readability(spark: SparkSession, data_dir: str, docs: DataFrame | None = None, keys: list[str] | None = None) -> DataFrame:
    docs = docs if docs is not None else all_documents(spark, data_dir)
    keys = keys or ["path"]
    return P.readability(docs, read_table(spark, data_dir, "easy_words"), keys)


# --- readability -------------------------------------------------------------


def readability_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters, words, sentences, syllables and their four plain ratios per document."""
    return _readability(spark, data_dir).select("path", *COUNT_COLUMNS, *RATIO_COLUMNS)


def readability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven readability grade formulas per document (unrounded)."""
    return _readability(spark, data_dir).select("path", *SCORE_COLUMNS)


def difficult_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words of two or more syllables missing from the language's easy-word list."""
    docs = all_documents(spark, data_dir)
    hard = P.difficult_word_counts(docs, read_table(spark, data_dir, "easy_words"))
    return docs.select("path").join(hard, on="path", how="left").select(
        "path", F.coalesce("difficult_words", F.lit(0)).cast("long").alias("difficult_words")
    )


def linsear_write_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linsear Write grade on the first 100 words of each document."""
    return _readability(spark, data_dir).select("path", "linsear_write_formula")


def text_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consensus school grade of all readability formulas."""
    return _readability(spark, data_dir).select("path", "grade", "text_standard")


def readability_profile(spark: SparkSession, data_dir: str, corpus: str) -> DataFrame:
    """The 18 measures for each labelled file of ``corpus``, with file and class."""
    docs = labelled(spark, data_dir, corpus).select("path", "file_name", "label_name", "lang", "text")
    return _readability(spark, data_dir, docs, ["path", "file_name", "label_name"]).select(
        "path", "file_name", "label_name", *P.READABILITY_COLUMNS
    )


def readability_profile_job(spark: SparkSession, data_dir: str, corpus: str = "speech", out_dir: str | None = None) -> DataFrame:
    """Readability measures per labelled file, written as one tab-separated sheet per class."""
    profile = materialize(readability_profile(spark, data_dir, corpus))
    out_dir = out_dir or new_scratch_dir(spark, "readability")
    SH.write_sheets(profile.drop("path").withColumnRenamed("file_name", "Filename"), out_dir, "label_name")
    return profile


def readability_by_class(spark: SparkSession, data_dir: str, corpus: str = "speech") -> DataFrame:
    """Documents, scored documents and mean readability and richness per class of a corpus."""
    profile = readability_profile(spark, data_dir, corpus)
    richness = token_type_counts_of(labelled(spark, data_dir, corpus)).select("path", brunet_column().alias("brunet"))
    joined = profile.join(richness, on="path", how="left")
    return joined.groupBy("label_name").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.col("lexicon_count") > 0).alias("n_scored"),
        F.avg("flesch_reading_ease").alias("mean_flesch_reading_ease"),
        F.avg("flesch_kincaid_grade").alias("mean_flesch_kincaid_grade"),
        F.avg("gunning_fog").alias("mean_gunning_fog"),
        F.avg("brunet").alias("mean_brunet"),
    )


# --- tokens, tags and richness -------------------------------------------------


def token_type_counts_of(docs: DataFrame) -> DataFrame:
    """``(path, n_tokens, n_types)`` of the analysis tokens."""
    toks = docs.select("path", clean_tokens(F.col("text")).alias("tokens"))
    return toks.select(
        "path", F.size("tokens").cast("long").alias("n_tokens"), F.size(F.array_distinct("tokens")).cast("long").alias("n_types")
    )


def brunet_column() -> F.Column:
    """Brunet's index of ``n_tokens`` and ``n_types``, 3 places; null without tokens."""
    return F.when(F.col("n_tokens") > 0, F.bround(SH.brunet(F.col("n_tokens"), F.col("n_types")), 3))


def brunet_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brunet's lexical richness index per document."""
    counts = token_type_counts_of(all_documents(spark, data_dir))
    return counts.select("path", brunet_column().alias("brunet"))


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token with its sentence and position, case and punctuation kept."""
    return P.split_sentences(all_documents(spark, data_dir), ["path"])


def _lexicon_tags(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    tokens = P.split_sentences(docs, ["path", "lang"])
    return P.tag_with_lexicon(tokens, read_table(spark, data_dir, "tag_lexicon"))


def pos_tag_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part-of-speech tag of every token from the lexicon (exact, then lower case, else 'misc')."""
    return _lexicon_tags(spark, data_dir, all_documents(spark, data_dir)).select("path", "sentence", "pos", "token", "tag")


def pos_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of every tag of the language's tag set per document, zero-filled."""
    docs = all_documents(spark, data_dir)
    tagged = _lexicon_tags(spark, data_dir, docs)
    return P.tag_counts(docs, tagged, read_table(spark, data_dir, "tag_lexicon"))


def pos_tag_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags from the greedy weighted tagger (lexicon hits win) for every token."""
    tagger = P.weighted_tagger(spark, read_table(spark, data_dir, "tag_lexicon"), read_table(spark, data_dir, "tag_weights"))
    return P.tag_weighted(all_documents(spark, data_dir), ["path"], tagger).select("path", "sentence", "pos", "token", "tag")


def pronoun_noun_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed pronoun tag counts over summed noun tag counts per document."""
    counts = pos_tag_counts(spark, data_dir)
    wanted = SH.PRONOUN_TAGS + SH.NOUN_TAGS
    wide = counts.filter(F.col("tag").isin(wanted)).groupBy("path").pivot("tag", wanted).agg(F.first("n"))
    wide = counts.select("path").distinct().join(wide, on="path", how="left").fillna(0, subset=wanted)
    ratio = SH.pronoun_noun_ratio([F.col(t) for t in SH.PRONOUN_TAGS], [F.col(t) for t in SH.NOUN_TAGS])
    return wide.select("path", ratio.alias("pnr"))


def _tags_of(docs: DataFrame, known: DataFrame) -> list[str]:
    """Every tag that ``known`` (``lang``, ``tag``) has for a language of ``docs``, and the tag of unknown tokens."""
    rows = known.join(docs.select("lang").distinct(), on="lang").select("tag").distinct().collect()
    return sorted({row["tag"] for row in rows} | {P.UNKNOWN_TAG})


def _pivot_counts(counts: DataFrame, tags: list[str], prefix: str = "") -> DataFrame:
    return counts.groupBy("path").pivot("tag", tags).agg(F.first("n")).select(
        "path", *[F.coalesce(F.col(t), F.lit(0)).cast("long").alias(prefix + t) for t in tags]
    )


def pos_profile_job(spark: SparkSession, data_dir: str, corpus: str = "speech", out_dir: str | None = None) -> DataFrame:
    """Weighted-tagger counts of every tag per labelled file, written as one sheet per class."""
    docs = labelled(spark, data_dir, corpus).select("path", "file_name", "label_name", "lang", "text")
    lexicon = read_table(spark, data_dir, "tag_lexicon")
    weights = read_table(spark, data_dir, "tag_weights")
    tagged = P.tag_weighted(docs, ["path"], P.weighted_tagger(spark, lexicon, weights))
    known = lexicon.select("lang", "tag").union(weights.select("lang", "tag"))
    counts = P.tag_counts(docs, tagged, known)
    wide = materialize(docs.select("path", "file_name", "label_name").join(_pivot_counts(counts, _tags_of(docs, known)), on="path"))
    out_dir = out_dir or new_scratch_dir(spark, "pos-counts")
    SH.write_sheets(wide.drop("path").withColumnRenamed("file_name", "Filename"), out_dir, "label_name")
    return wide


def merge_feature_tables(spark: SparkSession, data_dir: str, corpus: str = "speech") -> DataFrame:
    """Readability (Stat_), token-type (Stat_N_) and tag counts (POS_) joined per labelled file."""
    docs = labelled(spark, data_dir, corpus).select("path", "file_name", "label_name", "lang", "text")
    profile = readability_profile(spark, data_dir, corpus)
    types = token_type_counts_of(docs)
    lexicon = read_table(spark, data_dir, "tag_lexicon")
    tagged = _lexicon_tags(spark, data_dir, docs)
    counts = P.tag_counts(docs, tagged, lexicon)
    tags = _tags_of(docs, lexicon)
    stats = profile.select(
        "path", "label_name", F.col("file_name").alias("Filename"), *[F.col(c).alias(f"Stat_{c}") for c in P.READABILITY_COLUMNS]
    )
    merged = (
        stats.join(types.select("path", F.col("n_tokens").alias("Stat_N_tokens"), F.col("n_types").alias("Stat_N_types")), on="path")
        .join(_pivot_counts(counts, tags, "POS_"), on="path")
    )
    first = ["label_name", "Filename", "Stat_N_tokens", "Stat_N_types"]
    return merged.select(*first, *[c for c in merged.columns if c not in first and c != "path"])


def text_to_feature_sheet(spark: SparkSession, data_dir: str, corpus: str = "speech", out_dir: str | None = None) -> DataFrame:
    """Derived linguistic features of every labelled file straight from its text, written as one sheet per class.

    Readability measures, token and type counts and the weighted tagger's counts
    go through the same rules as ready-made sheets; tags that the rules name but
    the language lacks count 0.
    """
    docs = materialize(labelled(spark, data_dir, corpus).select("path", "file_name", "label_name", "lang", "text"))
    lexicon, weights = read_table(spark, data_dir, "tag_lexicon"), read_table(spark, data_dir, "tag_weights")
    known = lexicon.select("lang", "tag").union(weights.select("lang", "tag"))
    tags = _pivot_counts(P.tag_counts(docs, P.tag_weighted(docs, ["path"], P.weighted_tagger(spark, lexicon, weights)), known), _tags_of(docs, known), "POS_")
    measures = _readability(spark, data_dir, docs, ["path", "file_name", "label_name"])
    number = lambda name, kind: F.col(name) if kind == "string" else F.col(name).cast("double")
    stats = measures.select(
        "path", "label_name", F.col("file_name").alias("Filename"),
        *[number(name, kind).alias(f"Stat_{name}") for name, kind in measures.dtypes if name in P.READABILITY_COLUMNS],
    )
    types = token_type_counts_of(docs).select("path", *[F.col(name).cast("double").alias(f"Stat_N_{name[2:]}") for name in ("n_tokens", "n_types")])
    rows = stats.join(types, on="path").join(tags.select("path", *[F.col(name).cast("double").alias(name) for name in tags.columns[1:]]), on="path")
    rows = rows.withColumns({name: F.lit(0.0) for name in SH.RATE_COLUMNS if name.startswith("POS_") and name not in rows.columns})
    # A document takes the place of a sheet with a single line.
    derived = SH.derive_features(rows.withColumnRenamed("path", "sheet").withColumns({"line_no": F.lit(1), "LIWC_WC": F.col("Stat_lexicon_count")}))
    derived = derived.withColumn("Stat_Brunet", F.when(F.col("Stat_N_tokens") > 0, F.col("Stat_Brunet"))).drop("line_no").withColumnRenamed("sheet", "path")
    derived = materialize(derived)
    SH.write_sheets(derived.drop("path"), out_dir or new_scratch_dir(spark, "text-features"), "label_name")
    return derived


# --- feature sheets ------------------------------------------------------------


def _sheets(spark: SparkSession, data_dir: str):
    return SH.parse_sheets(read_table(spark, data_dir, "sheet_lines"))


def read_feature_table(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed rows of the raw feature sheets; lines with a wrong cell count are quarantined."""
    rows, quarantine = _sheets(spark, data_dir)
    quarantine.write.mode("errorifexists").parquet(quarantine_dir or new_scratch_dir(spark, "sheet-quarantine"))
    return rows


def rates_per_100_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 26 count columns as rates per 100 words of LIWC_WC, in long form."""
    rows, _ = _sheets(spark, data_dir)
    present = [c for c in SH.RATE_COLUMNS if c in rows.columns]
    words = F.col("LIWC_WC") if "LIWC_WC" in rows.columns else F.lit(None).cast("double")
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), SH.rate_per_100_words(F.col(c), words).alias("rate")) for c in present])
    return rows.select("sheet", "line_no", F.inline(pairs))


def drop_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows without Stat_lexicon_count and LIWC_WC."""
    rows, _ = _sheets(spark, data_dir)
    return SH.drop_features(rows)


def clamp_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with negative numeric values set to 0."""
    rows, _ = _sheets(spark, data_dir)
    return SH.clamp_negatives(rows)


def derive_feature_sheet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Derived feature rows (Brunet, PNR, rates, dropped and clamped columns), written per input sheet."""
    rows, _ = _sheets(spark, data_dir)
    derived = materialize(SH.derive_features(rows))
    out_dir = out_dir or new_scratch_dir(spark, "derived-sheets")
    named = derived.withColumn("sheet_name", F.col("sheet"))
    SH.write_sheets(named.drop("sheet", "line_no", "label_name"), out_dir, "sheet_name")
    return derived


def write_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write derived rows as tab-separated text per class and return them read back."""
    rows, _ = _sheets(spark, data_dir)
    derived = SH.derive_features(rows).drop("sheet", "line_no")
    out_dir = out_dir or new_scratch_dir(spark, "feature-table")
    SH.write_sheets(derived, out_dir, "label_name")
    columns = [c for c in derived.columns if c != "label_name"]
    columns = ["Filename", *[c for c in columns if c != "Filename"]]
    return SH.read_written_sheets(spark, out_dir, columns, "label_name")


def sheet_output_dir(root: str, label: str) -> str:
    """Folder of one class inside a written sheet folder."""
    return os.path.join(root, f"label_name={label}")
