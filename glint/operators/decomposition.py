"""Top right singular vectors of a table of sparse rows: tasks multiply a block of vectors, the driver turns it into new ones."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType
from pyspark.storagelevel import StorageLevel

# Vectors that go to the rows together: more of them mean fewer passes but more work in all.
BLOCK_WIDTH = 32
# A vector is finished when its error, relative to the distance of its neighbours, is below this.
TOLERANCE = 1e-6


def top_eigenvectors(product: Callable[[np.ndarray], np.ndarray], size: int, k: int, width: int = BLOCK_WIDTH, seed: int = 42) -> np.ndarray:
    """The ``k`` eigenvectors (columns) with the largest eigenvalues of a symmetric matrix without negative ones.

    ``product`` multiplies the matrix by a block of columns. The search space grows by every product (a block Lanczos
    method) and is cut back to its best part when it gets large. It ends when all ``k`` vectors are finished.
    """
    rng = np.random.default_rng(seed)
    block = np.linalg.qr(rng.normal(size=(size, min(width, size))))[0]
    basis, square = np.zeros((size, 0)), np.zeros((0, 0))
    while True:
        image, old = product(block), basis.shape[1]
        basis = np.hstack([basis, block])
        cross = basis.T @ image
        square = np.block([[square, cross[:old]], [cross[:old].T, (cross[old:] + cross[old:].T) / 2]])
        rest = _without(basis, image - basis @ cross)
        values, vectors = np.linalg.eigh(square)
        values, vectors = values[::-1], vectors[:, ::-1]
        directions, sizes, mix = np.linalg.svd(rest, full_matrices=False)
        floor = 1e-13 * max(values[0], 1e-300)  # what rounding leaves
        if basis.shape[1] == size:
            return basis @ vectors[:, :k]
        if basis.shape[1] > k:
            errors = np.linalg.norm(sizes[:, None] * (mix @ vectors[old:, :k]), axis=0)
            gaps = -np.diff(values[:k + 1], prepend=np.inf)
            if np.all(errors <= np.maximum(TOLERANCE * np.minimum(gaps[:k], gaps[1:]), 10 * floor)):
                return basis @ vectors[:, :k]
        if basis.shape[1] + width > 5 * k + 2 * width:
            kept = k + 2 * width
            basis, square = basis @ vectors[:, :kept], np.diag(values[:kept])
        block = directions[:, sizes > floor][:, :size - basis.shape[1]]
        if not block.shape[1]:
            # The space is closed under the matrix but still too small: go on in a new direction.
            block = _without(basis, rng.normal(size=(size, min(width, size - basis.shape[1]))))
        block = np.linalg.qr(_without(basis, block))[0]


def _without(basis: np.ndarray, block: np.ndarray) -> np.ndarray:
    """What is left of the columns of ``block`` outside the space of the orthonormal ``basis``."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
    return block


def top_singular_vectors(rows: DataFrame, n_columns: int, k: int, columns: np.ndarray | None = None) -> np.ndarray:
    """The top ``k`` right singular vectors (``n_columns`` x k) of sparse rows ``idx``, ``val``, without centring.

    With ``columns`` only these columns count. Every step is one pass over the rows, for a whole block of vectors.
    """
    spark, width = rows.sparkSession, n_columns
    columns = np.arange(width) if columns is None else columns
    # Kept for all passes; a lost part is computed again.
    rows = rows.select("idx", "val").persist(StorageLevel.MEMORY_AND_DISK)
    # Each task adds up its own product before it is moved, so there are no more tasks than cores.
    n_tasks = spark.sparkContext.defaultParallelism
    dealt = rows.coalesce(n_tasks)

    def product(block: np.ndarray) -> np.ndarray:
        whole = np.zeros((block.shape[1], width))
        whole[:, columns] = block.T
        shared = spark.sparkContext.broadcast(whole)

        def multiply(batches):
            total = np.zeros(shared.value.shape)
            for batch in batches:
                idx, val = batch.column("idx"), batch.column("val").flatten().to_numpy()
                at, sizes = idx.flatten().to_numpy().astype(np.int64), np.diff(idx.offsets.to_numpy())
                sizes = sizes[sizes > 0]
                if not len(at):
                    continue
                first = np.cumsum(sizes) - sizes
                for vector, out in zip(shared.value, total, strict=True):
                    out += np.bincount(at, val * np.repeat(np.add.reduceat(val * vector[at], first), sizes), width)
            for part, some in enumerate(np.array_split(total, n_tasks, axis=1)):
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([some.ravel()], pa.list_(pa.float64()))], names=["part", "sums"])

        def add(key, parts):
            return pa.table({"part": [key[0]], "sums": pa.array([sum(p.values.to_numpy() for p in parts["sums"])], pa.list_(pa.float64()))})

        schema = "part int, sums array<double>"
        found = dealt.mapInArrow(multiply, schema).groupBy("part").applyInArrow(add, schema).toArrow().sort_by("part")
        shared.destroy()
        sums = [s.values.to_numpy().reshape(len(whole), -1) for s in found["sums"]]
        return np.hstack(sums)[:, columns].T if sums else np.zeros(block.shape)

    try:
        found = top_eigenvectors(product, len(columns), min(k, len(columns)))
    finally:
        rows.unpersist()
    out = np.zeros((width, found.shape[1]))
    out[columns] = found
    return out


def project(rows: DataFrame, vectors: np.ndarray, key: str = "row_id") -> DataFrame:
    """(key, projection): each sparse row ``idx``, ``val`` times the columns of ``vectors``; zeros for a row without values."""
    shared = rows.sparkSession.sparkContext.broadcast(np.ascontiguousarray(vectors.T))

    def run(batches):
        for batch in batches:
            idx, val = batch.column("idx"), batch.column("val").flatten().to_numpy()
            at, n = idx.flatten().to_numpy(), batch.num_rows
            row = np.repeat(np.arange(n), np.diff(idx.offsets.to_numpy()))
            found = np.array([np.bincount(row, val * vector[at], n) for vector in shared.value]).reshape(-1, n).T
            ends = np.arange(n + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.ListArray.from_arrays(ends, found.ravel())], names=[key, "projection"])

    return rows.select(key, "idx", "val").mapInArrow(run, rows.select(key).schema.add("projection", ArrayType(DoubleType())))
