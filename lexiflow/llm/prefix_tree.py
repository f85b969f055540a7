"""Tree of the beginnings that conversations share.

Conversations often branch off from others: they reuse the first turns of a base
conversation and go on with turns of their own.  Their texts are not put
together for this.  A sequence of turns has a fingerprint that is a product: the
product of a whole follows from those of its parts, and that of an end from the
whole and its beginning.  So the fingerprint of every beginning of a branched
conversation is computed from two stored beginnings.  Beginnings with equal
fingerprints are one node of the tree; the stored turns that they refer to are
then compared, so that a node never joins different texts.

Sums over subtrees need no walk through the tree.  In every node the
conversation with the smallest id stands for the node.  A conversation shares
its turns with a smaller one up to some depth and stands for its own nodes from
there on, so each one's part in the sums of its nodes follows from that depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from lexiflow.llm.common import join_values, slices, stored

_PRIME = (1 << 127) - 1
_ROW_BITS = 33
#: Characters of a text that help to cut the table into sorted ranges.
_TEXT_START = 32


@lru_cache(maxsize=1 << 14)
def _power(base: int, turns: int) -> int:
    return pow(base, turns, _PRIME)


class Product(NamedTuple):
    """Fingerprint of a sequence of turns, with its numbers of turns and characters."""

    value: int = 0
    turns: int = 0
    chars: int = 0

    def followed_by(self, other: Product, base: int) -> Product:
        value = (self.value * _power(base, other.turns) + other.value) % _PRIME
        return Product(value, self.turns + other.turns, self.chars + other.chars)

    def after(self, start: Product, base: int) -> Product:
        """What follows ``start``, a beginning of this sequence."""
        turns = self.turns - start.turns
        return Product((self.value - start.value * _power(base, turns)) % _PRIME, turns, self.chars - start.chars)


def turn_product(role: str, text: str) -> Product:
    data = f"{len(role)} {role}{text}".encode("utf-8", "surrogatepass")
    return Product(xxhash.xxh3_128_intdigest(data) % (_PRIME - 1) + 1, 1, len(text))


def _key(value: int) -> bytes:
    return value.to_bytes(16, "big")


def _product(value: bytes, turns: int, chars: int) -> Product:
    return Product(int.from_bytes(value, "big"), turns, chars)


_ROOT = _key(0)
_KINDS = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
_TURN = "ref bigint, part int, conv_id bigint, at bigint, before binary, prefix binary, chars bigint, n_chars bigint"
_PLACE = "conv_id bigint, depth bigint, node binary, parent binary, chars_before bigint, chars bigint, ref bigint, turns bigint"


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*[column.to_pylist() for column in batch.columns])


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    """``rows`` as an Arrow batch with the columns that ``ddl`` names."""
    schema = pa.schema([(name, _KINDS[kind]) for name, kind in map(str.split, ddl.split(","))])
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, schema.types)], schema=schema)


def numbered_turns(turns: DataFrame, base: int) -> tuple[DataFrame, DataFrame]:
    """Place and fingerprint of every turn, and role and text of every turn, both with its ``ref``.

    The table is cut into sorted ranges, so a very long conversation spans
    several tasks.  Each multiplies its own turns; what a conversation brings
    along from earlier ranges is one product for each range.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", role, text)
    ranges = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, _TEXT_START))
    with_text = _TURN + ", role string, text string"

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, open_id, so_far = TaskContext.get().partitionId(), 0, None, Product()
        for batch in slices(batches):
            found = []
            for conv_id, role, text in _rows(batch):
                before = so_far if conv_id == open_id else Product()
                turn = turn_product(role, text)
                open_id, so_far = conv_id, before.followed_by(turn, base)
                ref, number = (part << _ROW_BITS) + number, number + 1
                found.append((ref, part, conv_id, so_far.turns, _key(before.value), _key(so_far.value), so_far.chars, turn.chars, role, text))
            yield _batch(found, with_text)

    ordered = ranges.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    table = stored(ordered.mapInArrow(multiply, with_text), "turns")
    last = F.max_by(F.struct("prefix", "at", "chars"), F.struct("conv_id", "at"))
    parts = table.groupBy("part").agg(F.min("conv_id").alias("first_id"), F.max("conv_id").alias("last_id"), last.alias("last"))
    brought: dict[tuple[int, int], Product] = {}
    open_id, so_far = None, Product()
    for part, first_id, last_id, end in parts.orderBy("part").collect():
        if first_id == open_id:
            brought[part, first_id] = so_far
        so_far = brought.get((part, last_id), Product()).followed_by(_product(*end), base)
        open_id = last_id

    def carry_on(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for ref, part, conv_id, at, before, prefix, chars, n_chars in _rows(batch):
                earlier = brought.get((part, conv_id))
                if earlier:
                    before = _key(earlier.followed_by(_product(before, at - 1, chars - n_chars), base).value)
                    prefix, at, chars = earlier.followed_by(_product(prefix, at, chars), base)
                    prefix = _key(prefix)
                found.append((ref, part, conv_id, at, before, prefix, chars, n_chars))
            yield _batch(found, _TURN)

    return table.drop("role", "text").mapInArrow(carry_on, _TURN), table.select("ref", "role", "text")


def _places(turns: DataFrame, branches: DataFrame, base: int) -> DataFrame:
    """One row for every beginning of every branched conversation, the empty one included."""
    most = branches.agg(F.max("head")).first()[0] or 0
    start = F.struct("at", "before", "prefix", "chars", "n_chars", "ref")
    known = turns.groupBy("conv_id").agg(
        F.count("*").alias("own_turns"), F.sort_array(F.collect_list(F.when(F.col("at") <= most, start))).alias("opening")
    )
    known = stored(known, "openings")
    all_branches = known.join(branches, "conv_id", "full").select(
        "conv_id",
        F.coalesce("own_turns", F.lit(0)).alias("own_turns"),
        "opening",
        F.coalesce("base_id", "conv_id").alias("base_id"),
        F.when(F.col("base_id").isNull(), 0).otherwise(F.greatest(F.coalesce("head", F.lit(0)), F.lit(0))).cast("int").alias("head"),
    )
    bases = all_branches.groupBy("base_id").agg(F.count("*").alias("branches"))
    bases = bases.join(known.select(F.col("conv_id").alias("base_id"), F.col("opening").alias("base_opening")), "base_id", "left")
    taken = F.coalesce(F.slice("base_opening", F.lit(1), F.col("head")), F.array().cast(known.schema["opening"].dataType))
    heads = join_values(all_branches, bases, "base_id", "branches").withColumn("taken", taken)
    heads = heads.select(
        "conv_id", "head", "own_turns", "taken",
        F.get("taken", F.size("taken") - 1).alias("kept"),
        F.get("opening", F.col("head") - 1).alias("left_out"),
        (F.size("taken") + F.greatest(F.col("own_turns") - F.col("head"), F.lit(0))).cast("bigint").alias("turns"),
    )
    heads = stored(heads, "heads")

    def splice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for conv_id, at, before, prefix, chars, n_chars, ref, kept, left_out, turns in _rows(batch):
                head, skipped = (_product(end["prefix"], end["at"], end["chars"]) if end else Product() for end in (kept, left_out))
                parent = head.followed_by(_product(before, at - 1, chars - n_chars).after(skipped, base), base)
                node = head.followed_by(_product(prefix, at, chars).after(skipped, base), base)
                found.append((conv_id, node.turns, _key(node.value), _key(parent.value), parent.chars, node.chars, ref, turns))
            yield _batch(found, _PLACE)

    own = join_values(turns, heads.select("conv_id", "head", "kept", "left_out", "turns", "own_turns"), "conv_id", "own_turns")
    own = own.where("at > head").select("conv_id", "at", "before", "prefix", "chars", "n_chars", "ref", "kept", "left_out", "turns")
    shared = heads.select("conv_id", "turns", F.explode("taken").alias("of")).selectExpr(
        "conv_id", "of.at", "of.prefix", "of.before", "of.chars - of.n_chars", "of.chars", "of.ref", "turns"
    )
    nothing = F.lit(0).cast("bigint")
    empty = heads.select("conv_id", nothing, F.lit(_ROOT), F.lit(None).cast("binary"), nothing, nothing, F.lit(None).cast("bigint"), "turns")
    return stored(own.mapInArrow(splice, _PLACE).union(shared).union(empty), "places")


def _nodes(places: DataFrame) -> DataFrame:
    """Members of every node, and the extremes of what they should agree on."""
    return places.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("turns").alias("longest"),
        F.min("depth").alias("depth"), F.max("depth").alias("deepest"), F.min("parent").alias("parent"), F.max("parent").alias("last_parent"),
        F.min("ref").alias("ref"), F.max("ref").alias("last_ref"),
    )


def _alike(places: DataFrame, nodes: DataFrame, texts: DataFrame) -> bool:
    """Whether the members of every node agree on its parent and on role and text of its last turn.

    Only nodes whose members refer to different stored turns need a look at the texts.
    """
    if not nodes.where("depth <> deepest or parent <> last_parent").isEmpty():
        return False
    doubtful = nodes.where("ref <> last_ref").select("node", "n_convs")
    refs = join_values(places.select("node", "ref"), doubtful, "node", "n_convs").distinct()
    turn = F.struct("role", "text")
    return refs.join(texts, "ref").groupBy("node").agg(F.min(turn).alias("low"), F.max(turn).alias("high")).where("low <> high").isEmpty()


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending ``conv_id`` values of each ``node``.

    Sorted ranges of a node's ids are joined in parallel; the digest then reads
    one piece of text after the other, as it has to.
    """

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces: dict[bytes, list[int]] = {}
            for conv_id, node in _rows(batch):
                pieces.setdefault(node, []).append(conv_id)
            yield _batch([(node, ids[0], ",".join(map(str, ids))) for node, ids in pieces.items()], "node binary, first_id bigint, ids string")

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_node, sha = None, hashlib.sha256()
        for batch in batches:
            found = []
            for node, _, ids in _rows(batch):
                if node == open_node:
                    sha.update(b",")
                else:
                    found.append((open_node, sha.hexdigest()))
                    open_node, sha = node, hashlib.sha256()
                sha.update(ids.encode())
            yield _batch(found, "node binary, ends_sha256 string")
        yield _batch([(open_node, sha.hexdigest())], "node binary, ends_sha256 string")

    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(join, "node binary, first_id bigint, ids string")
    in_order = pieces.repartition("node").sortWithinPartitions("node", "first_id")
    return in_order.mapInArrow(digest, "node binary, ends_sha256 string").where("node is not null")


def prefix_tree(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """Nodes of the tree of all beginnings of branched conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are in the
    order of ``turn``, nulls first, then of role and text.  ``branches`` has at
    most one row per ``conv_id``: the conversation starts with the first ``head``
    turns of ``base_id`` (all if there are fewer) in place of its own first
    ``head`` turns.  Heads are meant to be short; each is held in one row.  A
    conversation without such a row, or with a null base, keeps its turns.

    A node is a distinct sequence of turns that some conversation starts with.
    Returns ``conv_id``, the smallest member; ``depth``, its number of turns;
    ``parent_conv_id`` (null for the root); ``n_convs`` members; ``n_children``;
    ``n_leaves``, the childless nodes of its subtree; ``saved_tokens``, the
    characters that its subtree stores once instead of once for each member; and
    ``ends_sha256``, a digest of the members that end here.  Null role and text
    count as empty, turns without ``conv_id`` are left out, repeated rows are
    turns of their own, and empty tables give no rows.
    """
    branches = branches.selectExpr("cast(conv_id as bigint) as conv_id", "cast(base_id as bigint) as base_id", "cast(head as int) as head")
    for attempt in count():
        base = xxhash.xxh3_128_intdigest(f"base {attempt}") % _PRIME
        numbered, texts = numbered_turns(turns, base)
        places = _places(numbered, branches, base)
        nodes = stored(_nodes(places), "nodes")
        if _alike(places, nodes, texts):
            break

    several = nodes.where("n_convs > 1").select("node", F.col("conv_id").alias("first_id"), "longest", "n_convs")
    shared = stored(join_values(places.drop("parent", "ref"), several, "node", "n_convs"), "shared-places")
    copied = F.col("conv_id") != F.col("first_id")
    no_leaf = (F.col("depth") == F.col("turns")) & (copied | (F.col("longest") > F.col("depth")))
    members = shared.groupBy("conv_id").agg(
        F.max(F.when(copied, F.col("chars")).otherwise(0)).alias("copied"), F.max(no_leaf.cast("int")).alias("no_leaf"), F.count("*").alias("shared")
    )
    sums = join_values(shared.select("node", "conv_id", "chars_before"), stored(members, "members"), "conv_id", "shared").groupBy("node").agg(
        F.sum(F.greatest(F.col("copied") - F.col("chars_before"), F.lit(0))).alias("saved"), F.sum(1 - F.col("no_leaf")).alias("leaves")
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    digests = _digests(places.where("depth = turns").select("conv_id", "node"))
    tree = nodes.select("node", "parent", "conv_id", "depth", "n_convs").join(sums, "node", "left").join(children, "node", "left").join(digests, "node", "left")
    tree = tree.select(
        "node", "parent", "conv_id", "depth", "n_convs",
        F.coalesce("children", F.lit(0)).alias("n_children"),
        F.coalesce("leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
    tree = stored(tree, "tree")
    parents = tree.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("of"))
    below = join_values(tree.drop("node"), parents, "parent", "of")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return below.unionByName(tree.drop("node").where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("bigint"))).select(*columns)
