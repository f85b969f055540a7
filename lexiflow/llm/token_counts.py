"""Token counts per section of a document.

A document is encoded once as a whole, because tokens depend on their context
and counts of separately encoded sections do not add up to the document's.
Every token covers a span of bytes; the spans are joined to the sections'
spans, and each token counts in exactly one section.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiflow.llm.common import slices
from lexiflow.session import read_table

#: How byte-level BPE vocabularies of this kind split a text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space that the split pattern's look-ahead can't take in one go.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def ranks_path(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> str:
    """Path of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def _encoding(content: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]:
    """The encoder, one that takes a text as a single word, and the number of bytes of each token."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    encoder, whole = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}) for name, pattern in (("ranks", SPLIT_PATTERN), ("whole", r"[\s\S]+")))
    return encoder, whole, sizes


def encode(text: str, encoder: tiktoken.Encoding, whole: tiktoken.Encoding, long_space: re.Pattern = _LONG_SPACE) -> list[int]:
    """Tokens of a text, with long runs of white space cut out where the split pattern cuts them.

    The pattern takes a run as one word, but leaves its last character to what follows.
    """
    tokens, start = [], 0
    for run in long_space.finditer(text):
        end = run.end() - (run.end() < len(text))
        tokens += encoder.encode_ordinary(text[start : run.start()]) + whole.encode_ordinary(text[run.start() : end])
        start = end
    return tokens + encoder.encode_ordinary(text[start:])


def allocate(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Section of each token.

    ``bounds`` holds the start of every section and the end of the last one.  A
    token that crosses a boundary counts in the section that holds most of its
    bytes, and in the earlier one if two hold as many.
    """
    owner = np.searchsorted(bounds, starts, side="right") - 1
    last = np.searchsorted(bounds, ends, side="left") - 1
    for token in np.flatnonzero(last > owner):
        sections = np.arange(owner[token], last[token] + 1)
        shared = np.minimum(bounds[sections + 1], ends[token]) - np.maximum(bounds[sections], starts[token])
        owner[token] = sections[shared.argmax()]
    return owner


def _lines(data: bytes) -> np.ndarray:
    """Byte offsets of the lines of a text; a line break belongs to the line that it ends."""
    breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    return np.unique(np.concatenate([[0], breaks, [len(data)]]))


def section_token_counts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Tokens of every line of every text of ``docs``.

    Returns ``doc_id``, ``section`` (from 0), the character range ``begin``,
    ``end`` and ``n_tokens``; the counts of a document add up to the tokens of
    its whole text.  A null or empty text has one section without tokens.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(open(ranks_file, "rb").read())
    schema = pa.schema([("doc_id", pa.int64()), ("section", pa.int32()), ("begin", pa.int32()), ("end", pa.int32()), ("n_tokens", pa.int32())])

    def count(text: str) -> np.ndarray:
        encoder, whole, sizes = _encoding(ranks.value)
        data = text.encode("utf-8", "replace")
        bounds = _lines(data)
        if not data:
            return np.zeros((3, 1), np.int64)
        ends = np.cumsum(sizes[np.asarray(encode(text, encoder, whole), dtype=np.int64)])
        starts = np.concatenate([[0], ends[:-1]])
        counts = np.bincount(allocate(starts, ends, bounds), minlength=len(bounds) - 1)
        if len(data) > len(text):
            firsts = np.concatenate([[0], np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)])
            bounds = firsts[bounds]
        return np.stack([bounds[:-1], bounds[1:], counts])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            parts = [count(text.as_py() or "") for text in batch["text"]]
            sizes = [part.shape[1] for part in parts]
            columns = np.concatenate(parts, axis=1).astype(np.int32)
            doc_ids = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(parts)), sizes)))
            sections = np.concatenate([np.arange(size, dtype=np.int32) for size in sizes])
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(sections), *map(pa.array, columns)], schema=schema)

    columns = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(run, "doc_id bigint, section int, begin int, end int, n_tokens int")


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of the whole ``documents`` table."""
    return section_token_counts(read_table(spark, data_dir, "documents"), ranks_path())
