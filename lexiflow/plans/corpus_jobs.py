"""Jobs over delivered corpus files: ingest, cleaning, analysis and corpus statistics.

Each job takes a SparkSession and the folder holding the input tables (one
Parquet table per name) and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiflow.functions import text as T
from lexiflow.operators import corpus_stats as CS
from lexiflow.operators.analysis import AnalysisSettings, LanguageResources, analyze
from lexiflow.operators.features import term_counts as count_terms
from lexiflow.operators.folds import class_index as index_classes
from lexiflow.session import new_scratch_dir, read_table
from lexiflow.sources import corpus as C
from lexiflow.sources.store import DocumentStore


def corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw delivery table ``corpus_files``."""
    return read_table(spark, data_dir, "corpus_files")


def language_resources(spark: SparkSession, data_dir: str) -> LanguageResources:
    """Stem table and stop lists of ``data_dir``."""
    return LanguageResources(read_table(spark, data_dir, "stems"), read_table(spark, data_dir, "stop_words"))


def labelled(spark: SparkSession, data_dir: str, corpus: str | None, with_class: bool = True) -> DataFrame:
    """Current labelled documents of ``corpus`` (every corpus when None).

    Files directly under a labelled corpus folder have no class; they are left
    out of training and class statistics unless ``with_class`` is False.
    """
    docs = C.read_labelled_corpus(corpus_files(spark, data_dir), corpus)
    return docs.filter(F.col("label_name").isNotNull()) if with_class else docs


def all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current decodable documents of both roots."""
    return C.current_documents(corpus_files(spark, data_dir))


# --- sources -------------------------------------------------------------


def read_labelled_corpus(spark: SparkSession, data_dir: str, corpus: str | None = None) -> DataFrame:
    """Path, file name, class (the folder as written) and text of each labelled document."""
    return labelled(spark, data_dir, corpus, with_class=False).select("path", "file_name", "label_name", "text")


def read_documents(spark: SparkSession, data_dir: str, corpus: str | None = None) -> DataFrame:
    """Path, file name and text of each incoming document, flat or in a subfolder."""
    docs = C.read_documents(corpus_files(spark, data_dir), corpus)
    return docs.select("path", "file_name", "text")


def corpus_ingest_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge all deliveries into a document table keyed by path and return that table.

    Undecodable current files go to the store's quarantine table.  With
    ``store_dir`` given the merge continues an existing store; otherwise a new
    store is made below the checkpoint folder.
    """
    store = DocumentStore.open_or_new(spark, store_dir, "documents")
    store.merge(corpus_files(spark, data_dir))
    return store.documents().select(*C.DOCUMENT_COLUMNS)


def quarantine_bad_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unusable or suspicious deliveries with a reason each, written as a table and read back."""
    report = C.quarantine_report(corpus_files(spark, data_dir))
    out_dir = out_dir or new_scratch_dir(spark, "quarantine")
    report.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def filter_classes(
    spark: SparkSession, data_dir: str, corpus: str = "forum", classes: tuple[str, ...] = ("bikes", "ham radio", "pets")
) -> DataFrame:
    """Labelled documents of the named classes only."""
    return CS.filter_classes(labelled(spark, data_dir, corpus), list(classes)).select("path", "label_name")


def strip_message_markup(spark: SparkSession, data_dir: str, corpus: str = "forum") -> DataFrame:
    """Forum posts without header, signature block and quoted lines."""
    docs = labelled(spark, data_dir, corpus, with_class=False)
    return docs.select("path", CS.strip_message_markup(F.col("text")).alias("text"))


def class_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of every labelled corpus with ids in name order, sizes and class count."""
    return index_classes(labelled(spark, data_dir, None), by=["corpus"]).select(
        "corpus", "label_name", "class_id", "n_docs", "n_classes"
    )


# --- text analysis -------------------------------------------------------


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased, compatibility-decomposed text without combining marks, per document."""
    return all_documents(spark, data_dir).select("path", T.normalize_text(F.col("text")).alias("text"))


def strip_punctuation_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized text with ASCII punctuation and Unicode digits deleted."""
    normalized = normalize_text(spark, data_dir)
    return normalized.select("path", T.strip_punctuation_digits(F.col("text")).alias("text"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space tokens of the cleaned text of every document."""
    return all_documents(spark, data_dir).select("path", T.clean_tokens(F.col("text")).alias("tokens"))


def _rewritten_tokens(spark: SparkSession, data_dir: str, settings: AnalysisSettings) -> DataFrame:
    docs = all_documents(spark, data_dir)
    analyzed = analyze(
        docs.select("path", "lang", "text"), settings, language_resources(spark, data_dir), keys=["path", "lang"]
    )
    return analyzed.select("path", F.col("terms").alias("tokens"))


def stem_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens replaced by their stems in the document's language; stop words stay."""
    return _rewritten_tokens(spark, data_dir, AnalysisSettings(stemmed=True))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stemmed tokens without the stop words of the document's language."""
    return _rewritten_tokens(spark, data_dir, AnalysisSettings(stemmed=True, stop_words=True))


def ngrams(spark: SparkSession, data_dir: str, lo: int = 1, hi: int = 3) -> DataFrame:
    """All space-joined n-grams of each document's tokens for n in [lo, hi]."""
    toks = tokenize(spark, data_dir)
    return toks.select("path", T.ngrams(F.col("tokens"), lo, hi).alias("terms"))


def analyze_text(
    spark: SparkSession,
    data_dir: str,
    stemmed: bool = True,
    stop_words: bool = True,
    ngram_lo: int = 1,
    ngram_hi: int = 2,
) -> DataFrame:
    """Terms of every document under one analysis setting."""
    docs = all_documents(spark, data_dir).select("path", "lang", "text")
    settings = AnalysisSettings(stemmed, stop_words, ngram_lo, ngram_hi)
    return analyze(docs, settings, language_resources(spark, data_dir), keys=["path", "lang"]).select("path", "terms")


def term_counts(
    spark: SparkSession, data_dir: str, corpus: str = "reviews", settings: AnalysisSettings = AnalysisSettings()
) -> DataFrame:
    """Occurrences of each term in each labelled document of ``corpus``."""
    docs = labelled(spark, data_dir, corpus, with_class=False).select("path", "lang", "text")
    analyzed = analyze(docs, settings, language_resources(spark, data_dir), keys=["path", "lang"])
    return count_terms(analyzed, ["path"]).select("path", "term", "tf")


def whitespace_tokenizer(text: F.Column) -> F.Column:
    """A caller-style tokenizer: split on single ASCII spaces, dropping empty strings."""
    return F.filter(F.split(text, " "), lambda t: t != "")


def custom_tokenizer(spark: SparkSession, data_dir: str, corpus: str = "reviews", tokenizer=whitespace_tokenizer) -> DataFrame:
    """Term counts per document with the caller's tokenizer after normalization.

    ``tokenizer`` maps a text Column to an array<string> Column (any Column
    expression or a pandas UDF).
    """
    docs = labelled(spark, data_dir, corpus, with_class=False)
    tokens = docs.select("path", tokenizer(T.normalize_text(F.col("text"))).alias("terms")).repartition("path")
    return count_terms(tokens, ["path"]).select("path", "term", "tf")


# --- corpus statistics ---------------------------------------------------


def _labelled_tokens(spark: SparkSession, data_dir: str, with_class: bool = True) -> DataFrame:
    docs = labelled(spark, data_dir, None, with_class)
    return docs.select("path", "corpus", "label_name", T.clean_tokens(F.col("text")).alias("tokens"))


def corpus_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus and class: documents, empty documents, tokens, distinct tokens, mean length."""
    return CS.corpus_statistics(_labelled_tokens(spark, data_dir))


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts held by two or more labelled documents of a corpus."""
    return CS.duplicate_texts(labelled(spark, data_dir, None, with_class=False)).select("corpus", "text_md5", "n_docs", "n_classes")


def vocabulary_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct unigrams, bigrams and trigrams per corpus."""
    return CS.vocabulary_size_estimate(_labelled_tokens(spark, data_dir, with_class=False)).select("corpus", "n", "n_distinct")


def document_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of tokens per document, per corpus and class."""
    return CS.document_length_quantiles(_labelled_tokens(spark, data_dir))


def token_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and distinct tokens per document."""
    toks = tokenize(spark, data_dir)
    n_tokens, n_types = CS.token_type_counts(F.col("tokens"))
    return toks.select("path", n_tokens.alias("n_tokens"), n_types.alias("n_types"))



# --- reference SQL ---------------------------------------------------------------
# Plain-SQL statements of some jobs above, over the tables registered as views
# under their own names.  Tests run them in an independent SQL engine and
# compare the results with the Spark jobs.

CURRENT_DOCUMENTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at DESC, file_id DESC) AS rn
  FROM corpus_files
), decoded AS (
  SELECT *, try(decode(content)) AS raw FROM ranked WHERE rn = 1
)
SELECT path, file_id, root, corpus, lang, folder, file_name,
       CASE WHEN root = 'labelled' THEN folder END AS label_name,
       CASE WHEN starts_with(raw, chr(65279)) THEN substr(raw, 2) ELSE raw END AS text,
       modified_at, arrived_at
FROM decoded WHERE raw IS NOT NULL
"""

READ_LABELLED_CORPUS_SQL = f"""
SELECT path, file_name, label_name, text FROM ({CURRENT_DOCUMENTS_SQL}) WHERE root = 'labelled'
"""

READ_DOCUMENTS_SQL = f"""
SELECT path, file_name, text FROM ({CURRENT_DOCUMENTS_SQL}) WHERE root = 'incoming'
"""

QUARANTINE_REPORT_SQL = """
WITH deliveries AS (
  SELECT file_id, any_value(path) AS path, any_value(arrived_at) AS arrived_at, any_value(file_name) AS file_name,
         any_value(size_bytes) AS size_bytes, bool_or(try(decode(content)) IS NULL) AS invalid, count(*) AS copies
  FROM corpus_files GROUP BY file_id
), flagged AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at DESC, file_id DESC) AS rn FROM deliveries
)
SELECT file_id, path, 'invalid_utf8' AS reason FROM flagged WHERE invalid
UNION ALL SELECT file_id, path, 'empty' FROM flagged WHERE size_bytes = 0
UNION ALL SELECT file_id, path, 'hidden_name' FROM flagged WHERE starts_with(file_name, '_') OR starts_with(file_name, '.')
UNION ALL SELECT file_id, path, 'redelivered' FROM flagged WHERE copies > 1
UNION ALL SELECT file_id, path, 'superseded' FROM flagged WHERE rn > 1
"""

CLASS_INDEX_SQL = f"""
WITH docs AS ({READ_LABELLED_CORPUS_SQL.replace("SELECT path, file_name, label_name, text", "SELECT corpus, label_name")}),
classes AS (SELECT corpus, label_name, count(*) AS n_docs FROM docs WHERE label_name IS NOT NULL GROUP BY corpus, label_name)
SELECT corpus, label_name,
       CAST(row_number() OVER (PARTITION BY corpus ORDER BY label_name) - 1 AS INTEGER) AS class_id,
       n_docs, CAST(count(*) OVER (PARTITION BY corpus) AS INTEGER) AS n_classes
FROM classes
"""

FILTER_CLASSES_SQL = f"""
SELECT path, label_name FROM ({CURRENT_DOCUMENTS_SQL})
WHERE root = 'labelled' AND corpus = 'forum' AND label_name IN ('bikes', 'ham radio', 'pets')
"""

DUPLICATE_TEXTS_SQL = f"""
SELECT corpus, md5(text) AS text_md5, count(*) AS n_docs, count(DISTINCT label_name) AS n_classes
FROM ({CURRENT_DOCUMENTS_SQL}) WHERE root = 'labelled' AND label_name IS NOT NULL
GROUP BY corpus, md5(text) HAVING count(*) >= 2
"""
