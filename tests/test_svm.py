"""Classifiers against an independent optimum: the primal conditions on the data itself."""

import itertools

import numpy as np
import pytest

from lexiflow.operators import svm_tasks


def objective(x, y, scale, w, b, squared):
    slack = np.maximum(0, 1 - y * (x @ w + b))
    return 0.5 * w @ w + (0.5 * b * b + scale @ slack**2 if squared else scale @ slack)


@pytest.mark.parametrize("loss", ["hinge", "squared_hinge"])
def test_thousands_of_documents_take_few_passes(loss, monkeypatch):
    source = np.random.default_rng(5)
    n, length = 6_000, 20
    labels = source.integers(2, size=n)
    columns = (source.zipf(1.3, size=(n, length)) + 7 * labels[:, None] * source.integers(2, size=(n, length))) % 3_000
    matrix = svm_tasks.Matrix(columns.ravel().astype(np.int32), np.full(n * length, length**-0.5, np.float32), np.arange(1, n + 1) * length, 3_000)
    passes, by_row = [], svm_tasks.Matrix.by_row
    monkeypatch.setattr(svm_tasks.Matrix, "by_row", lambda self, vector: passes.append(self.n_rows / n) or by_row(self, vector))
    signs = 2.0 * labels - 1
    point = svm_tasks.optimum(matrix, signs, np.ones(n), loss)
    assert sum(passes) < 600

    def cost(at):
        short = np.maximum(0, 1 - signs * (by_row(matrix, at[:-1]) + at[-1]))
        return 0.5 * at[:-1] @ at[:-1] + (short.sum() if loss == "hinge" else 0.5 * at[-1] ** 2 + (short**2).sum())

    assert all(cost(point + size * source.normal(size=len(point))) >= cost(point) - 1e-6 for size in (1e-2, 1e-3, 1e-4) for _ in range(50))
