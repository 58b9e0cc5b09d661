"""Helpers for Spark vector columns and their executor-side NumPy matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from runlore.functions.columns import ColumnOrName

# Target number of pairwise products held in memory per task (8 MB of doubles).
PRODUCTS_PER_BLOCK = 1 << 20
# Below this row count, matrix multiplication is limited by memory bandwidth.
MIN_BLOCK_ROWS = 64

ArrowRows = pa.RecordBatch | pa.Table


def is_valid_vector(vector: ColumnOrName, dimensions: int) -> Column:
    """Check that a vector is nonzero and has exactly ``dimensions`` elements, all finite."""
    # NaN sorts above infinity, and array_contains returns null for an array containing null.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    is_complete = (F.size(vector) == dimensions) & ~F.array_contains(
        vector, F.expr("float('inf')")
    )
    return F.coalesce(
        is_complete & (max_abs > 0) & (max_abs < float("inf")), F.lit(False)
    )


def vector_sum(vector: str, dimensions: int) -> Column:
    """Sum vectors element-wise, with partial aggregation before the shuffle."""
    return F.expr(
        f"array({', '.join(f'sum({vector}[{i}])' for i in range(dimensions))})"
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert equal-length vectors to the rows of a float64 matrix; null elements become NaN."""
    elements = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return elements.astype(np.float64).reshape(-1, dimensions)


def to_vectors(matrix: np.ndarray, dtype: type = np.float32) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(dtype, copy=False).ravel())


def filter_and_normalize_embeddings(
    batch: ArrowRows, dimensions: int
) -> tuple[ArrowRows, np.ndarray]:
    """Return the rows with a valid ``embedding`` and their L2-normalized embedding matrix."""
    batch = batch.filter(pc.equal(pc.list_value_length(batch["embedding"]), dimensions))
    matrix = to_matrix(batch["embedding"], dimensions)
    valid_mask = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
    if not valid_mask.all():
        batch = batch.filter(valid_mask)
        matrix = matrix[valid_mask]
    return batch, normalize_rows(matrix)


def row_blocks(row_count: int, width: int) -> Iterator[slice]:
    """Generate row slices sized to fit one block, given ``width`` values per row."""
    block_rows = max(MIN_BLOCK_ROWS, PRODUCTS_PER_BLOCK // max(width, 1))
    return (
        slice(start, start + block_rows) for start in range(0, row_count, block_rows)
    )


def sum_by_row(
    row_ids: np.ndarray,
    term_ids: np.ndarray,
    weights: np.ndarray,
    vectors: np.ndarray,
    row_count: int,
) -> np.ndarray:
    """Compute the weighted sum of term vectors per row; ``row_ids`` must be sorted ascending.

    A row is never split across blocks, so its result is independent of its position in the batch.
    """
    sums = np.zeros((row_count, vectors.shape[1]))
    row_offsets = np.flatnonzero(np.diff(row_ids, prepend=-1))
    block_ids = row_offsets * vectors.shape[1] // PRODUCTS_PER_BLOCK
    for starts in (
        np.split(row_offsets, np.flatnonzero(np.diff(block_ids)) + 1)
        if len(row_ids)
        else ()
    ):
        block = slice(
            starts[0], np.searchsorted(row_ids, row_ids[starts[-1]], side="right")
        )
        products = vectors[term_ids[block]] * weights[block, None]
        sums[row_ids[starts]] = np.add.reduceat(products, starts - starts[0])
    return sums
