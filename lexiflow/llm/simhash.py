"""Near-duplicate documents by SimHash fingerprints.

A fingerprint summarises the word shingles of a text in 64 bits; texts that
share most shingles differ in few bits.  Fingerprints are embedded as the bit
counts of 32 two-bit segments.  The Manhattan distance of two count vectors
never exceeds the number of differing bits, so a range join on a grid over the
counts finds every close pair, and an exact bit comparison confirms it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lexiflow.llm.common import slices, stored
from lexiflow.llm.components import connected_components
from lexiflow.session import read_table

HASH_SEED = 42
SHINGLES_AT_A_TIME = 1 << 16
_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
_BITS_OF_BYTE = np.array([[value >> bit & 1 for bit in range(8)] for value in range(256)], dtype=np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of one text, as an unsigned 64-bit number.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A text with fewer words than a shingle is one shingle; a null
    text or one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    total = max(1, len(words) - shingle_words + 1)
    ends = ends[min(shingle_words, len(words)) - 1 :]
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, total, SHINGLES_AT_A_TIME):
        spans = zip(starts[first : first + SHINGLES_AT_A_TIME].tolist(), ends[first : first + SHINGLES_AT_A_TIME].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
        octets = hashes.view(np.uint8).reshape(-1, 8)
        for place in range(8):
            ones[8 * place : 8 * place + 8] += np.bincount(octets[:, place], minlength=256) @ _BITS_OF_BYTE
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fingerprint`` of every row of ``docs``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(text.as_py(), shingle_words) for text in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    columns = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def segment_counts(bits: Column) -> Column:
    """Bit counts (0 to 2) of the 32 two-bit segments, each in unary notation in its segment's place.

    In unary notation the differing bits of two codes add up to the Manhattan
    distance of the counts.
    """
    any_bit = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(_LOW_BITS))
    both_bits = bits.bitwiseAND(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(_LOW_BITS))
    return any_bit.bitwiseOR(F.shiftleft(both_bits, 1))


def shared_groups(count: int, max_bits: int) -> int:
    """Groups of segments in which close fingerprints must agree, so that about one in a cell of ``count`` is there by chance.

    Counts of random bits hold 1.5 bits of information a segment.  More groups make cells smaller, but more of them.
    """
    groups = 3
    while groups + max_bits < _SEGMENTS and count > 2 ** (1.5 * _SEGMENTS * groups / (groups + max_bits)):
        groups += 1
    return groups


def close_fingerprints(prints: DataFrame, max_bits: int, shared: int = 3) -> DataFrame:
    """Pairs of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one row per ``fingerprint`` with its representative ``rep``.
    The segments form ``max_bits + shared`` groups.  Vectors within ``max_bits``
    of each other differ in at most that many groups, so they fall into the same
    grid cell over some ``shared`` groups.  Each row is sent to the cells of every
    ``shared`` groups; pairs in a cell are bounded by Manhattan distance, then
    compared exactly.  Returns ``left`` and ``right`` representatives.
    """
    groups = max_bits + shared
    group_masks = [sum(0b11 << 2 * segment for segment in range(group, _SEGMENTS, groups)) for group in range(groups)]
    masks = [_signed(reduce(int.__or__, chosen)) for chosen in combinations(group_masks, shared)]
    counts = prints.withColumn("counts", segment_counts(F.col("fingerprint")))
    cells = counts.select(
        "rep",
        "fingerprint",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("axes"), F.col("counts").bitwiseAND(F.lit(mask)).alias("cell")) for n, mask in enumerate(masks)])
        ).alias("at"),
    ).select("rep", "fingerprint", "at.axes", "at.cell")
    left, right = cells.alias("l"), cells.alias("r")
    differing = lambda code: F.bit_count(code(F.col("l.fingerprint")).bitwiseXOR(code(F.col("r.fingerprint"))))
    return (
        left.join(
            right,
            (F.col("l.cell") == F.col("r.cell"))
            & (F.col("l.axes") == F.col("r.axes"))
            & (F.col("l.fingerprint") < F.col("r.fingerprint"))
            & (differing(segment_counts) <= max_bits)
            & (differing(lambda bits: bits) <= max_bits),
        )
        .select(F.col("l.rep").alias("left"), F.col("r.rep").alias("right"))
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs``.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` reachable over fingerprints that
    differ in at most ``max_bits`` bits.  Equal fingerprints are merged before
    the join, so a group of copies costs one row.  Null and empty texts have
    fingerprint zero and are linked like any other.  Rows that share a
    ``doc_id`` are one document; a row without ``doc_id`` joins the group of an
    equal fingerprint, but no group is linked through it.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("rep"))
    same_id = prints.groupBy("doc_id").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low <> high")
    repeated = same_id.join(prints, "doc_id").join(classes, "fingerprint").select("doc_id", "rep")
    links = close_fingerprints(classes.where("rep is not null"), max_bits, shared_groups(classes.count(), max_bits)).union(repeated)
    components = connected_components(links)
    groups = classes.join(components, F.col("rep") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "rep").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: three-word shingles, at most 3 differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
