import numpy as np
import pytest

from glint.operators.decomposition import project, top_eigenvectors, top_singular_vectors


@pytest.mark.parametrize(("n_rows", "size", "k"), [(300, 400, 40), (4, 90, 20), (50, 12, 12)])
def test_vectors_take_few_passes(n_rows, size, k):
    # Made-up rows; those of the second case span less than k directions.
    rows = np.random.default_rng(1).normal(size=(n_rows, size)) / np.arange(1, size + 1)
    passes = []

    def product(block):
        passes.append(block.shape[1])
        return rows.T @ (rows @ block)

    found = top_eigenvectors(product, size, k)
    assert len(passes) < 20
    assert np.allclose(found.T @ found, np.eye(k), atol=1e-9)
    rank = min(k, n_rows)
    want = np.linalg.svd(rows, full_matrices=False)[2][:rank]
    assert np.allclose(np.abs((want * found.T[:rank]).sum(axis=1)), 1, atol=1e-9)


def test_rows_of_a_table(spark):
    # Made-up rows, one without values. Only columns 0, 2 and 3 count.
    rows = [(1, [0, 1], [3.0, 9.0]), (2, [2], [2.0]), (3, [], []), (4, [3], [1.0])]
    table = spark.createDataFrame(rows, "row_id long, idx array<int>, val array<double>").repartition(3)
    vectors = top_singular_vectors(table, 4, 2, np.array([0, 2, 3]))
    assert np.allclose(np.abs(vectors), [[1, 0], [0, 0], [0, 1], [0, 0]], atol=1e-9)
    got = {r.row_id: np.abs(r.projection).tolist() for r in project(table, vectors).collect()}
    assert got == {1: pytest.approx([3, 0]), 2: pytest.approx([0, 2]), 3: [0, 0], 4: pytest.approx([0, 0])}
