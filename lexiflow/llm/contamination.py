"""Search for benchmark passages in documents, allowing a share of edits.

An occurrence of an item of m characters with at most k edits shares at least
m + 1 - q - kq character q-grams with it, and all of them lie within k diagonals
of each other.  Short items take shorter q-grams, so that the bound stays above 0.  Shared q-grams are counted in overlapping diagonal bands, the
bands that reach the bound are kept, and a banded alignment decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiflow.llm.common import slices
from lexiflow.session import read_table

GRAM = 8
MAX_EDIT_SHARE = 0.1
INDEX_CHARS = 5_000_000
CHARS_AT_A_TIME = 1 << 20
_FILTER_BITS = 20
_MATCH = "doc_id bigint, item_id bigint, begin int, end int, edits int"


def normalized(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Code points in lower case with each run of white space as one space, and their places in ``text``."""
    lower = (text or "").lower()
    if len(lower) != len(text or ""):
        lower = "".join(low if len(low := char.lower()) == 1 else char for char in text)
    codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    space = (codes == 32) | (codes - 9 < 5) | (codes == 0xA0) | (codes == 0x3000) | (codes - 0x2000 < 0x0B)
    codes = np.where(space, np.uint32(32), codes)
    places = np.flatnonzero(~(space & np.concatenate([[True], space[:-1]])))
    return codes[places], places


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for the q-gram at each place."""
    count = len(codes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    wide, hashes = codes.astype(np.uint64), np.zeros(count, np.uint64)
    for shift in range(size):
        hashes *= np.uint64(0x100000001B3)
        hashes += wide[shift : shift + count]
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def aligned(item: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """Best place of ``item`` in ``region`` with at most ``budget`` edits: begin, end and edits, or None.

    Edit distance with free ends in the region.  ``region`` is the item's length
    plus the width of the band, so each row of the table is one short vector.
    """
    whole = region.tobytes().find(item.tobytes())
    if whole >= 0 and whole % item.itemsize == 0:
        return whole // item.itemsize, whole // item.itemsize + len(item), 0
    places = np.arange(len(region) + 1)
    cost, origin = np.zeros(len(places), np.int64), places.copy()
    for char in item:
        step = cost[:-1] + (region != char)
        down = cost + 1
        best, source = down.copy(), origin.copy()
        diagonal = step <= down[1:]
        best[1:][diagonal] = step[diagonal]
        source[1:][diagonal] = origin[:-1][diagonal]
        # a gap along the region costs one per place: the running minimum of cost - place, carried with its place
        packed = np.minimum.accumulate((best - places + len(places)) * (len(places) + 1) + (len(places) - places))
        came = len(places) - packed % (len(places) + 1)
        cost, origin = packed // (len(places) + 1) - len(places) + places, source[came]
        if cost.min() > budget:
            return None
    end = int(cost.argmin())
    return int(origin[end]), end, int(cost[end])


@dataclass
class ItemIndex:
    """Sorted q-grams of items that are searched for by q-grams of the same size."""

    ids: list
    codes: list[np.ndarray]
    budgets: np.ndarray
    needed: np.ndarray
    gram: int
    hashes: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    common: np.ndarray
    reach: int

    @classmethod
    def build(cls, items: list[tuple[int, np.ndarray, int]], gram: int) -> ItemIndex:
        """``items`` are ids, normalized codes and numbers of allowed edits."""
        lengths = np.array([len(codes) for _, codes, _ in items], dtype=np.int64)
        budgets = np.array([budget for *_, budget in items], dtype=np.int64)
        hashes = [gram_hashes(codes, gram) for _, codes, _ in items]
        flat = np.concatenate([*hashes, np.empty(0, np.uint64)])
        order = np.argsort(flat, kind="stable")
        owners = np.repeat(np.arange(len(items), dtype=np.int32), [len(h) for h in hashes])[order]
        offsets = np.concatenate([np.arange(len(h), dtype=np.int32) for h in hashes])[order]
        common = np.zeros(1 << _FILTER_BITS, dtype=bool)
        common[flat >> np.uint64(64 - _FILTER_BITS)] = True
        needed = lengths + 1 - gram - budgets * gram
        return cls([i for i, *_ in items], [c for _, c, _ in items], budgets, needed, gram, flat[order], owners, offsets, common, int(lengths.max()))

    def find(self, codes: np.ndarray, places: np.ndarray) -> list[tuple]:
        """(item id, begin, end, edits) of every item found in a normalized text, one row per separate occurrence."""
        found: dict[tuple, tuple] = {}
        for start in range(0, max(1, len(codes)), CHARS_AT_A_TIME):
            part = codes[start : start + CHARS_AT_A_TIME + 2 * self.reach]
            for item, low, high in self._regions(part):
                wanted, budget = self.codes[item], int(self.budgets[item])
                if match := aligned(wanted, part[low:high], budget):
                    begin, end, edits = start + low + match[0], start + low + match[1], match[2]
                    found.setdefault((item, begin), (self.ids[item], int(places[begin]), int(places[end - 1]) + 1, edits))
        return _separate(found)

    def _regions(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Item and part of ``codes`` of each diagonal band that holds enough shared q-grams."""
        hashes = gram_hashes(codes, self.gram)
        at = np.flatnonzero(self.common[hashes >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(self.hashes, hashes[at])
        high = np.searchsorted(self.hashes, hashes[at], side="right")
        sizes = high - low
        if not sizes.any():
            return
        entry = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        item = self.owners[entry].astype(np.int64)
        width = self.budgets[item] + 1
        band = (np.repeat(at, sizes) - self.offsets[entry] + self.reach) // width
        span = np.int64((len(codes) + 2 * self.reach) + 2)
        # each of an item's q-grams counts once in a band, however often the text repeats it
        once = np.unique((item * span + band) * (self.reach + 1) + self.offsets[entry])
        keys, counts = np.unique(once // (self.reach + 1), return_counts=True)
        both = counts.copy()
        neighbours = np.flatnonzero(np.diff(keys) == 1)
        both[neighbours] += counts[neighbours + 1]
        for key in keys[both >= self.needed[keys // span]]:
            which, band_no = int(key // span), int(key % span)
            first = band_no * int(self.budgets[which] + 1) - self.reach
            slack = 2 * int(self.budgets[which]) + 1
            yield which, max(0, first - slack), min(len(codes), first + len(self.codes[which]) + 2 * slack)


def item_indexes(items: list[tuple], gram: int = GRAM, max_edit_share: float = MAX_EDIT_SHARE) -> list[ItemIndex]:
    """Indexes of ``items`` (id and text), one for each size of q-grams; most items take the largest."""
    by_size: dict[int, list] = {}
    for item_id, text in items:
        codes = _trimmed(normalized(text)[0])
        budget = int(len(codes) * max_edit_share)
        size = min(gram, len(codes) // (budget + 1))
        if size:
            by_size.setdefault(size, []).append((item_id, codes, budget))
    return [ItemIndex.build(alike, size) for size, alike in sorted(by_size.items())]


def find_items(indexes: list[ItemIndex], text: str | None) -> list[tuple]:
    """(item id, begin, end, edits) of every item found in ``text``."""
    codes, places = normalized(text)
    return [match for index in indexes for match in index.find(codes, places)]


def _trimmed(codes: np.ndarray) -> np.ndarray:
    return codes[:-1] if len(codes) and codes[-1] == 32 else codes


def _separate(found: dict[tuple, tuple]) -> list[tuple]:
    """The best of matches of one item that overlap."""
    kept: list[tuple] = []
    for match in sorted(found.values(), key=lambda m: (str(m[0]), m[1], m[3])):
        if kept and kept[-1][0] == match[0] and match[1] < kept[-1][2]:
            if match[3] < kept[-1][3]:
                kept[-1] = match
        else:
            kept.append(match)
    return kept


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, gram: int = GRAM, max_edit_share: float = MAX_EDIT_SHARE, index_chars: int = INDEX_CHARS
) -> DataFrame:
    """Occurrences of benchmark items in ``docs``.

    An occurrence differs from the item in at most ``max_edit_share`` of its
    characters, after lower-casing and joining white space.  Returns ``doc_id``,
    ``item_id``, the character range ``begin``, ``end`` in the document and
    ``edits``; a passage that two items share is reported for both.  Null and
    empty texts and items match nothing; items too short for an edit match exactly.

    The items are sent to the tasks in blocks of about ``index_chars``
    characters; a larger benchmark takes more passes over the documents.
    """
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // index_chars) or 1
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    result = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        index = docs.sparkSession.sparkContext.broadcast(item_indexes([tuple(row) for row in rows], gram, max_edit_share))
        found = texts.mapInArrow(_finder(index), _MATCH)
        result = found if result is None else result.union(found)
    return result


def _finder(index):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(doc, *match) for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]) for match in find_items(index.value, text.as_py())]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 5, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "begin", "end", "edits"])

    return run


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All occurrences of ``benchmark`` items in the whole ``documents`` table."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
