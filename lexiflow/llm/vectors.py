"""Near-duplicate embeddings by sorted random projections.

Each pass gives every vector a key of random hyperplane signs and sorts the
vectors by it; vectors at a small angle share long key prefixes and end up near
each other.  Neighbours within a window are compared exactly, and the links of
all passes are united.  The number of passes follows from the number of vectors
and the wanted recall, if vectors spread evenly over the keys.  Where they
crowd, as in a dense topic, a window reaches less far: each pass measures for
every vector how likely it has missed a link.  Vectors above the allowed share
go through further passes among themselves, and those that stay above it are
compared with each other by block-wise matrix products.  Links within each
connected group are counted in the same way, so groups larger than a window
lose none.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiflow.llm.common import stored
from lexiflow.llm.components import connected_components
from lexiflow.session import read_table

WINDOW = 64
MISSED_SHARE = 0.001
BLOCK = 1024
ROWS_AT_A_TIME = 2048
KEY_BITS = 63
# Passes over crowded vectors go on while each round of them settles this share.
FURTHER_PASSES = 8
SETTLED_SHARE = 0.3

_DEVIATIONS = np.linspace(0, 8, 1601)
_NORMAL_SHARES = np.array([(1 + math.erf(x / math.sqrt(2))) / 2 for x in _DEVIATIONS])


def _unit_rows(vectors: pa.Array) -> np.ndarray:
    """Rows of a list column of equal lengths as unit vectors in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def passes_needed(count: int, threshold: float, window: int = WINDOW, missed: float = MISSED_SHARE) -> int:
    """Passes after which a pair at the threshold was missed with probability ``missed`` at most.

    A pair meets in a window if its keys agree on the prefix that leaves about
    ``window / 2`` of ``count`` vectors together.
    """
    prefix = max(1.0, math.log2(2 * max(count, 1) / window))
    meets = (1 - math.acos(threshold) / math.pi) ** prefix
    return math.ceil(math.log(missed) / math.log1p(-min(meets, 0.999)))


def _log_missed(keys: np.ndarray, sides: np.ndarray, threshold: float, window: int) -> np.ndarray:
    """For each but the first and last ``window`` of sorted vectors, the logarithm of the chance that a link at the threshold was missed.

    ``sides`` are the dot products with the planes.  A partner is within the
    window for certain if its key agrees on more bits than the keys a window
    away do; each bit agrees with a chance that depends on how far the vector
    is from the plane.
    """
    here = keys[window:-window]
    apart = np.minimum(here ^ keys[: -2 * window], here ^ keys[2 * window :])
    bits = np.minimum(KEY_BITS + 1 - np.frexp(apart.astype(np.float64))[1], KEY_BITS)
    angle = math.acos(min(threshold, 1 - 1e-9))
    agree = np.log(np.interp(np.abs(sides[window:-window]) / math.tan(angle), _DEVIATIONS, _NORMAL_SHARES))
    meets = np.exp(np.cumsum(agree, axis=1)[np.arange(len(here)), bits - 1])
    return np.log1p(-np.minimum(meets, 1 - 1e-12))


def _neighbour_links(vectors: DataFrame, number: int, dimension: int, threshold: float, window: int) -> DataFrame:
    """Links ``a``, ``b`` that one sorted pass finds, and rows with null ``b`` and the logarithm of the chance that ``a`` missed one.

    Vectors near the end of a partition have no such row: their partners may be in the next one.
    """
    planes = np.random.default_rng(number).standard_normal((dimension, KEY_BITS))
    weights = 1 << np.arange(KEY_BITS - 1, -1, -1, dtype=np.int64)
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("log_missed", pa.float64())])

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                key = (_unit_rows(batch["vector"]) @ planes > 0) @ weights
                yield pa.RecordBatch.from_arrays([pa.array(key), batch["node"], batch["vector"]], ["key", "node", "vector"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, units = np.empty(0, np.int64), np.empty((0, dimension))
        recent, sorted_keys, sides = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, KEY_BITS))
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(start, ROWS_AT_A_TIME)
                old = len(nodes)
                nodes = np.concatenate([nodes, part["node"].to_numpy()])
                units = np.concatenate([units, _unit_rows(part["vector"])])
                for first in range(old, len(nodes), window):
                    low, high = max(0, first - window), min(first + window, len(nodes))
                    right, left = np.nonzero(units[first:high] @ units[low:high].T >= threshold)
                    right, left = right + first, left + low
                    near = (left < right) & (right - left <= window)
                    pairs = [pa.array(nodes[left[near]]), pa.array(nodes[right[near]]), pa.nulls(int(near.sum()), pa.float64())]
                    yield pa.RecordBatch.from_arrays(pairs, schema=schema)
                recent = np.concatenate([recent, nodes[old:]])
                sorted_keys = np.concatenate([sorted_keys, part["key"].to_numpy()])
                sides = np.concatenate([sides, units[old:] @ planes])
                if len(recent) > 2 * window:
                    missed = _log_missed(sorted_keys, sides, threshold, window)
                    yield pa.RecordBatch.from_arrays([pa.array(recent[window:-window]), pa.nulls(len(missed), pa.int64()), pa.array(missed)], schema=schema)
                    recent, sorted_keys, sides = recent[-2 * window :], sorted_keys[-2 * window :], sides[-2 * window :]
                nodes, units = nodes[-window:], units[-window:]

    keyed = vectors.mapInArrow(keys, "key bigint, node bigint, vector array<float>")
    return keyed.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(compare, "a bigint, b bigint, log_missed double")


def _met_blocks(members: DataFrame, block: int) -> DataFrame:
    """``members`` dealt out so that each two of a component meet in a group of ``place``, ``parts``, ``i`` and ``j``.

    ``members`` has ``node``, ``component``, ``copies`` and ``vector``.  Small
    components share a block; large ones are dealt out to blocks, and each two
    blocks of a component meet in one task of at most about twice ``block`` rows.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    small = sizes.where(F.col("size") <= block).agg(F.sum("size")).first()[0] or 0
    bins = -(-small // block) or 1
    parts = F.ceil(F.col("size") / block).cast("int")
    sized = members.join(sizes, "component").withColumn("parts", parts)
    mine = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    placed = sized.select(
        "node", "component", "copies", "vector",
        F.when(F.col("parts") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(bins))).alias("place"),
        "parts", mine.alias("mine"),
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return placed.select(
        "node", "component", "copies", "vector", "mine", "parts", "place", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j")
    )


def _links_among(vectors: DataFrame, count: int, threshold: float) -> DataFrame:
    """Links that connect all of ``vectors`` that a comparison of each two of them would connect."""

    def connect(table: pa.Table) -> pa.Table:
        units, nodes = _unit_rows(table["vector"].combine_chunks()), table["node"].to_numpy()
        first = np.arange(len(nodes))
        for start in range(0, len(units), BLOCK):
            rows, columns = np.nonzero(units[start : start + BLOCK] @ units.T >= threshold)
            while True:
                before = first.copy()
                np.minimum.at(first, rows + start, before[columns])
                np.minimum.at(first, before[columns], first[rows + start])
                first = first[first]
                if (first[rows + start] == first[columns]).all():
                    break
        moved = first != np.arange(len(nodes))
        return pa.table({"a": nodes[moved], "b": nodes[first[moved]]})

    one = vectors.select("node", F.lit(0).cast("bigint").alias("component"), F.lit(1).cast("bigint").alias("copies"), "vector")
    met = _met_blocks(one, min(max(BLOCK, count // 32), 8 * BLOCK))
    return met.groupBy("place", "parts", "i", "j").applyInArrow(connect, "a bigint, b bigint")


def _all_links(vectors: DataFrame, count: int, dimension: int, threshold: float, window: int, missed: float) -> DataFrame:
    """Links that connect the near-duplicates among ``count`` vectors (``node``, ``vector``) of equal length.

    A pair is settled as soon as one of its vectors is, so only unsettled vectors go on.
    """
    links = vectors.sparkSession.createDataFrame([], "a bigint, b bigint")
    chances = vectors.sparkSession.createDataFrame([], "node bigint, log_missed double")
    rest, left, number, more = vectors, count, 0, passes_needed(count, threshold, window, missed)
    while left > 1:
        for number in range(number, number + more):
            found = stored(_neighbour_links(rest, number, dimension, threshold, window), "neighbours")
            links = links.union(found.where("b is not null").select("a", "b"))
            chances = chances.union(found.where("b is null").select(F.col("a").alias("node"), "log_missed"))
        settled = chances.groupBy("node").agg(F.sum("log_missed").alias("log_missed")).where(F.col("log_missed") <= math.log(missed))
        rest = stored(rest.join(settled, "node", "left_anti"), "crowded")
        before, left, number, more = left, rest.count(), number + 1, FURTHER_PASSES
        if left <= BLOCK or left > (1 - SETTLED_SHARE) * before:
            break
    return links.union(stored(_links_among(rest, left, threshold), "crowded-links")) if left > 1 else links


def _linked_counts(members: DataFrame, threshold: float) -> DataFrame:
    """Number of vectors linked to each node within its component (see :func:`_met_blocks`)."""

    def count(table: pa.Table) -> pa.Table:
        units = _unit_rows(table["vector"].combine_chunks())
        component, copies, mine = (table[name].to_numpy() for name in ("component", "copies", "mine"))
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        totals = np.zeros(len(units), np.int64)
        for start in range(0, len(units), BLOCK):
            rows = slice(start, start + BLOCK)
            linked = (units[rows] @ units.T >= threshold) & (component[rows, None] == component[None, :])
            if i != j:
                linked &= mine[rows, None] != mine[None, :]
            linked[np.arange(len(linked)), start + np.arange(len(linked))] = False
            totals[rows] = linked @ copies
        return pa.table({"node": table["node"], "linked": totals})

    found = _met_blocks(members, BLOCK).groupBy("place", "parts", "i", "j").applyInArrow(count, "node bigint, linked bigint")
    return found.groupBy("node").agg(F.sum("linked").alias("linked"))


def near_duplicate_vectors(
    table: DataFrame, vector: str = "embedding", key: str = "vec_id", threshold: float = 0.95, window: int = WINDOW, missed: float = MISSED_SHARE
) -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``threshold``.

    Returns for every row ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest ``vec_id`` reachable, itself included)
    and ``kept`` (true for one row of each group).  Equal vectors are compared
    once.  Null, empty and zero vectors and those with null or non-finite
    components link with nothing, nor do vectors of different lengths.  A row
    without ``vec_id`` links with nothing and is kept.  No rows give no rows.
    """
    rows = table.select(F.col(key).cast("bigint").alias("vec_id"), F.col(vector).cast("array<float>").alias("vector"))
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    sound = F.col("vec_id").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x)) & (size > 0) & (size < float("inf"))
    marked = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    nodes = marked.where("sound").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = stored(nodes.select("node", "copies", "vector"), "vectors")
    spark = table.sparkSession
    links = spark.createDataFrame([], "a bigint, b bigint")
    for dimension, count in nodes.groupBy(F.size("vector").alias("d")).count().collect():
        alike = nodes.where(F.size("vector") == dimension).select("node", "vector")
        links = links.union(_all_links(alike, count, dimension, threshold, window, missed))
    groups = stored(connected_components(links), "vector-groups")
    members = nodes.join(groups, "node")
    counts = stored(_linked_counts(members, threshold), "link-counts")
    known = nodes.join(groups, "node", "left").join(counts, "node", "left").select(
        F.col("vector").alias("of"),
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    linked = marked.where("sound").join(known, F.col("vector") == F.col("of")).select("vec_id", "n_links", "component_id")
    alone = marked.where("not sound").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table at a cosine of 0.95."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.95)
