"""The multi-model solver against optimality conditions, and review features against a direct computation."""

import math

import numpy as np
import pyarrow as pa
import pytest
from glint.operators.tuning import grids, macro_f1, plan_searches


def test_macro_f1():
    predicted = np.array([[1, 1], [1, 0], [0, 0], [1, 0]], bool)
    assert np.allclose(macro_f1(np.array([1, 1, 0, 0]), predicted), [(2 / 3 + 4 / 5) / 2, (4 / 5 + 2 / 3) / 2])


def test_halving_keeps_a_third_each_round():
    counts = {}
    for search in plan_searches(grids(), 1200):
        alive, counts[search.model, search.method] = len(search.alive), 0
        for _ in search.rounds:
            counts[search.model, search.method] += alive
            alive = -(-alive // 3)
    for model, grid, halving in (("linear_svc", 24, 35), ("logistic_regression", 60, 90), ("multinomial_nb", 30, 46)):
        assert [counts[model, m] for m in ("grid_search", "random_search", "halving_grid_search", "halving_random_search")] == [grid, 10, halving, halving]
