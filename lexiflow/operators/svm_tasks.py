"""Linear support vector classifiers of splits whose terms fit in a task, though not their documents' dot products.

A task holds one split as a sparse matrix.  It takes few but long Newton steps,
each found by conjugate gradients over the documents near the margin.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lexiflow.operators.svm_partitions import ACCURACY, ROUNDING

if TYPE_CHECKING:
    from lexiflow.operators.svm import Classifier

#: Entries that are multiplied at once, so that products take little memory.
PIECE = 500_000
MAX_STEPS = 2_000
MAX_INNER_STEPS = 500
SHORTEST = 1e-6
# How far dual coefficients move for a missing margin of 1, its growth per renewal, and how exact a renewal's point is.
FIRST_DUAL_STEP, DUAL_STEP_GROWTH, RENEWAL = 0.3, 3.0, 0.3


class Matrix:
    """Documents as rows of a sparse matrix: column and value of each entry, and where each row ends."""

    def __init__(self, columns: np.ndarray, values: np.ndarray, ends: np.ndarray, n_columns: int) -> None:
        self.columns, self.values, self.ends, self.n_columns, self.n_rows = columns, values, ends, n_columns, len(ends)
        lengths = np.diff(ends, prepend=0)
        self.rows = np.flatnonzero(lengths)
        self.lengths = lengths[self.rows]
        self.starts = ends[self.rows] - self.lengths
        cuts = np.flatnonzero(np.diff(self.starts // PIECE)) + 1
        self.pieces = list(zip([0, *cuts], [*cuts, len(self.rows)])) if len(self.rows) else []

    def _entries(self) -> Iterator[tuple[slice, slice]]:
        """Rows and entries of every piece."""
        for first, end in self.pieces:
            yield slice(first, end), slice(self.starts[first], self.starts[end - 1] + self.lengths[end - 1])

    def by_row(self, of_columns: np.ndarray) -> np.ndarray:
        """Each row's dot product with ``of_columns``."""
        result = np.zeros(self.n_rows)
        for rows, entries in self._entries():
            products = self.values[entries] * of_columns[self.columns[entries]]
            result[self.rows[rows]] = np.add.reduceat(products, self.starts[rows] - entries.start)
        return result

    def by_column(self, of_rows: np.ndarray) -> np.ndarray:
        """Sum of the rows, each times its number in ``of_rows``."""
        result = np.zeros(self.n_columns)
        for rows, entries in self._entries():
            products = self.values[entries] * np.repeat(of_rows[self.rows[rows]], self.lengths[rows])
            result += np.bincount(self.columns[entries], weights=products, minlength=self.n_columns)
        return result

    def where(self, kept: np.ndarray) -> Matrix:
        """The matrix with the ``kept`` entries only."""
        before = np.concatenate([[0], np.cumsum(kept)])
        return Matrix(self.columns[kept], self.values[kept], before[self.ends], self.n_columns)

    def of_rows(self, chosen: np.ndarray) -> Matrix:
        """The matrix with the ``chosen`` rows only."""
        lengths = np.diff(self.ends, prepend=0)
        kept = np.repeat(chosen, lengths)
        return Matrix(self.columns[kept], self.values[kept], np.cumsum(lengths[chosen]), self.n_columns)


def _conjugate_gradients(matrix: Matrix, bend: np.ndarray, ridge: np.ndarray, target: np.ndarray, accuracy: float) -> np.ndarray:
    """Solve ``(ridge + A' bend A) x = target``, where a row of ``A`` is a document and a 1 for the intercept."""
    scale = ridge.copy()
    scale[-1] += bend.sum()
    found, rest = np.zeros(len(target)), target.copy()
    lead = along = rest / scale
    size = rest @ lead
    goal = accuracy**2 * size
    for _ in range(MAX_INNER_STEPS):
        across = bend * (matrix.by_row(along[:-1]) + along[-1])
        image = ridge * along + np.append(matrix.by_column(across), across.sum())
        step = size / (along @ image)
        found += step * along
        rest -= step * image
        lead = rest / scale
        size, before = rest @ lead, size
        if size <= goal:
            break
        along = lead + size / before * along
    return found


def optimum(matrix: Matrix, signs: np.ndarray, upper: np.ndarray, loss: str) -> np.ndarray:
    """Coefficients and the intercept, right to ``ACCURACY`` of the largest coefficient.

    ``upper`` holds each document's cost.  The squared hinge is minimized by
    Newton steps.  The hinge has no slope at its corner, so smooth losses around
    the documents' current dual coefficients take its place, which are renewed
    until the dual bound proves the optimum.
    """
    hinge = loss == "hinge"
    step = FIRST_DUAL_STEP
    point, margins, old = np.zeros(matrix.n_columns + 1), np.zeros(matrix.n_rows), np.zeros(matrix.n_rows)
    penalty = np.ones(matrix.n_columns + 1)
    penalty[-1] = 0.0 if hinge else 1.0

    def dual_of(missing: np.ndarray) -> np.ndarray:
        return np.clip(old + step * missing, 0, upper) if hinge else 2 * upper * np.maximum(missing, 0)

    def smooth_loss(missing: np.ndarray) -> float:
        dual = dual_of(missing)
        return float((dual * missing - (dual - old) ** 2 / (2 * step)).sum() if hinge else 0.5 * dual @ np.maximum(missing, 0))

    for _ in range(MAX_STEPS):
        missing = 1 - signs * margins
        dual = dual_of(missing)
        balance = float(dual @ signs)
        total = np.append(matrix.by_column(signs * dual), balance)
        slope = penalty * point - total
        lost = float(upper @ (np.maximum(missing, 0) if hinge else np.maximum(missing, 0) ** 2))
        gain = float(dual.sum()) - (0.0 if hinge else lost)
        # an intercept without penalty asks for balanced dual coefficients; what is missing weakens the bound
        unbalanced = (abs(point[-1]) + 1) * abs(balance) if hinge else 0.0
        gap = 0.5 * (penalty * point) @ point + lost - gain + 0.5 * (penalty * total) @ total + unbalanced
        if gap <= max(0.5 * (ACCURACY * np.abs(point[:-1]).max(initial=0.0)) ** 2, ROUNDING * (1 + lost)):
            return point
        steepness = float(np.sqrt(slope @ slope))
        if hinge and steepness <= RENEWAL * min(1.0, float(np.sqrt(((dual - old) ** 2).sum() / step))):
            old, step = dual, step * DUAL_STEP_GROWTH
            continue
        bends = (upper > 0) & ((dual > 0) & (dual < upper) if hinge else missing > 0)
        bend = np.full(bends.sum(), step) if hinge else 2 * upper[bends]
        ridge = penalty.copy()
        ridge[-1] += 1e-9 * bend.sum() if len(bend) else 1.0
        move = _conjugate_gradients(matrix.of_rows(bends), bend, ridge, -slope, min(0.1, steepness))
        turn = matrix.by_row(move[:-1]) + move[-1]
        value, descent, size = smooth_loss(missing), slope @ move, 1.0
        along, across = (penalty * point) @ move, (penalty * move) @ move
        rounding = ROUNDING * (1 + abs(value))
        while size > SHORTEST and smooth_loss(1 - signs * (margins + size * turn)) + size * along + 0.5 * size**2 * across > value + 1e-4 * size * descent + rounding:
            size /= 2
        point, margins = point + size * move, margins + size * turn
    raise ArithmeticError("the classifier did not converge")


def _read(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, Matrix, np.ndarray, list[str]]:
    """Labels, weights, ranks and terms of the documents in ``batches``."""
    places: dict[str, int] = {}
    found: dict[str, list[np.ndarray]] = {name: [] for name in ("labels", "lengths", "columns", "values", "ranks")}
    for batch in batches:
        lengths = batch["terms"].value_lengths().to_numpy()
        terms = batch["terms"].flatten().dictionary_encode()
        own = np.array([places.setdefault(term, len(places)) for term in terms.dictionary.to_pylist()], np.int32)
        norms = batch["norm"].to_numpy()
        found["labels"].append(batch["label"].to_numpy())
        found["lengths"].append(lengths)
        found["columns"].append(own[terms.indices.to_numpy()])
        found["values"].append((batch["weights"].flatten().to_numpy() / np.repeat(np.where(norms > 0, norms, 1.0), lengths)).astype(np.float32))
        found["ranks"].append(batch["ranks"].flatten().to_numpy().astype(np.int32))
    labels, lengths, columns, values, ranks = (np.concatenate(found.pop(name)) for name in list(found))
    return labels, Matrix(columns, values, np.cumsum(lengths, dtype=np.int64), len(places)), ranks, list(places)


def _fitted(found: tuple[np.ndarray, Matrix, np.ndarray, list[str]], classifier: Classifier, loss: str) -> pa.RecordBatch:
    """Coefficients of one classifier, or why it has none."""
    labels, matrix, ranks, terms = found
    if classifier.k is not None:
        matrix = matrix.where(ranks < classifier.k)
    positive = labels == classifier.positive
    member = positive | (classifier.negative < 0) | (labels == classifier.negative)
    upper = np.where(member, classifier.cost * np.array(classifier.class_weights)[labels], 0.0)
    try:
        if not terms and (classifier.negative < 0 or len(classifier.class_weights) == 2):
            raise ArithmeticError("no training document has a term of the vocabulary")
        point = optimum(matrix, np.where(positive, 1.0, -1.0), upper, loss)
        used = np.flatnonzero(point[:-1])
        names, coefs, error = [None, *(terms[place] for place in used)], [point[-1], *point[used]], None
    except ArithmeticError as failure:
        names, coefs, error = [None], [None], str(failure)
    columns = {
        "task": pa.array([classifier.task] * len(names), pa.int32()), "term": pa.array(names, pa.string()),
        "coef": pa.array(coefs, pa.float64()), "error": pa.array([error] * len(names), pa.string()),
    }
    return pa.RecordBatch.from_pydict(columns)


def fit_in_tasks(rows: DataFrame, of_split: dict[int, list[Classifier]], loss: str) -> DataFrame:
    """Coefficients of the classifiers of some splits: ``task``, ``term`` (null for the intercept), ``coef`` and ``error``.

    Each split has a task; each pair of classes has one where a split has many.
    Where these are fewer than can run at once, their classifiers are dealt out
    to several tasks, each with the documents they need.
    """
    jobs: dict[tuple[int, int, int], list[Classifier]] = {}
    for split, classifiers in of_split.items():
        for classifier in classifiers:
            pair = (classifier.positive, classifier.negative) if classifier.negative >= 0 else (-1, -1)
            jobs.setdefault((split, *pair), []).append(classifier)
    shares = max(1, rows.sparkSession.sparkContext.defaultParallelism // len(jobs))
    dealt, places = [], []
    for (split, *pair), classifiers in jobs.items():
        for first in range(min(shares, len(classifiers))):
            places += [(len(dealt), split, None if pair[0] < 0 else label) for label in sorted(set(pair))]
            dealt.append(classifiers[first::shares])
    places = F.broadcast(rows.sparkSession.createDataFrame(places, "job int, of int, only int"))
    norm = F.col("norm") if "norm" in rows.columns else F.lit(1.0)
    mine = rows.join(places, (F.col("split") == F.col("of")) & (F.col("only").isNull() | (F.col("label") == F.col("only"))))
    columns = mine.select(
        "job", F.col("label").cast("int").alias("label"), norm.cast("double").alias("norm"), "terms",
        F.col("weights").cast("array<double>").alias("weights"), F.col("ranks").cast("array<int>").alias("ranks"),
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((batch for batch in batches if batch.num_rows), None)
        if first is not None:
            found = _read(chain([first], batches))
            for classifier in dealt[first["job"][0].as_py()]:
                yield _fitted(found, classifier, loss)

    return columns.repartitionById(len(dealt), "job").mapInArrow(fit, "task int, term string, coef double, error string")
