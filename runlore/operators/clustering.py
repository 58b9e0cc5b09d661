"""K-means clustering of normalized ``embedding`` vectors. Invalid vectors are skipped.

Each iteration scans all vectors, and each task shuffles one partial sum per cell. Initial centres
are chosen by hashing the normalized vectors, so cells do not depend on row order or partitioning.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlore.batches import slice_batches
from runlore.errors import IntegrityError
from runlore.functions.vectors import (
    ArrowRows,
    row_blocks,
    to_matrix,
    to_vectors,
    normalize_rows,
    filter_and_normalize_embeddings,
)
from runlore.schemas import schema_to_ddl

# Maximum number of elements in the centres broadcast to every task (1 GB of doubles).
MAX_CENTRE_ELEMENTS = 1 << 27


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre by Euclidean distance."""
    half_squared_norms = np.einsum("ij,ij->i", centres, centres) / 2
    cell_ids = np.empty(len(points), np.int32)
    for block in row_blocks(len(points), len(centres)):
        cell_ids[block] = (points[block] @ centres.T - half_squared_norms).argmax(
            axis=1
        )
    return cell_ids


def fit_centres(
    vectors: DataFrame, initial_centres: np.ndarray, passes: int = 2
) -> np.ndarray:
    """Fit one unit-length centre per initial centre. A few passes are enough for query routing."""
    centres = initial_centres
    for _ in range(passes if len(centres) > 1 else 0):
        centres = normalize_rows(_update_centres(vectors, centres, centres)[0])
    return centres


def fit_kmeans(
    entries: DataFrame,
    dimensions: int,
    num_cells: int,
    tolerance: float = 0.01,
    max_passes: int = 200,
) -> tuple[DataFrame, np.ndarray]:
    """Run k-means and return the valid entries, with ``cell`` and ``distance``, and the centres.

    Each centre is the exact mean of its cell, and the fraction of entries closer to another centre
    is at most ``tolerance``. Raises ``IntegrityError`` if not converged within ``max_passes``.
    """
    prev_centres = sample_initial_centres(
        entries, entries.count(), dimensions, num_cells
    )
    centres, _ = _update_centres(entries, prev_centres, prev_centres)
    for _ in range(max_passes):
        next_centres, reassigned_fraction = _update_centres(
            entries, centres, prev_centres
        )
        if reassigned_fraction <= tolerance or np.allclose(
            centres, prev_centres, rtol=0, atol=1e-7
        ):
            return assign_cells(entries, prev_centres, centres), centres
        prev_centres, centres = centres, next_centres
    raise IntegrityError(f"The cells are still moving after {max_passes} passes.")


def sample_initial_centres(
    vectors: DataFrame, row_count: int, dimensions: int, num_cells: int
) -> np.ndarray:
    """Return up to ``num_cells`` distinct unit vectors with the lowest hashes, or zeros if none."""
    if num_cells * dimensions > MAX_CENTRE_ELEMENTS:
        raise ValueError(
            f"{num_cells} centres are too many to broadcast; ask for fewer cells."
        )

    def sample_by_hash(fraction: float) -> np.ndarray:
        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            projection = 1e6 * np.random.default_rng(0).normal(size=dimensions)
            for batch in slice_batches(batches):
                _, points = filter_and_normalize_embeddings(batch, dimensions)
                hashes, first_idx = np.unique(
                    (points.round(5) * projection).sum(1) % 1, return_index=True
                )
                candidates = to_vectors(
                    points[first_idx[hashes < fraction]], np.float64
                )
                yield pa.record_batch(
                    {"draw": hashes[hashes < fraction], "seed": candidates}
                )

        candidates = vectors.select("embedding").mapInArrow(
            sample_partition, "draw double, seed array<double>"
        )
        selected = (
            candidates.dropDuplicates(["draw"])
            .orderBy("draw")
            .limit(num_cells)
            .toArrow()
        )
        return to_matrix(selected["seed"], dimensions)

    # This fraction of the hash range yields enough samples unless the table is mostly duplicates.
    fraction = 8 * num_cells / max(row_count, 1)
    if len(centres := sample_by_hash(fraction)) < num_cells and fraction < 1:
        centres = sample_by_hash(1)
    return centres if len(centres) else np.zeros((1, dimensions))


def nearest_cell(entries: DataFrame, centres: np.ndarray) -> Column:
    """Return a column with the nearest cell to each ``embedding``, or null for invalid vectors."""
    centres_bc = entries.sparkSession.sparkContext.broadcast(centres)

    def assign_slice(vectors: pa.Array) -> pa.Array:
        indexed = pa.record_batch(
            {"row": np.arange(len(vectors)), "embedding": vectors}
        )
        valid_rows, points = filter_and_normalize_embeddings(
            indexed, centres_bc.value.shape[1]
        )
        cell_ids = np.full(len(vectors), -1, np.int32)
        cell_ids[valid_rows["row"].to_numpy()] = nearest_centre(
            points, centres_bc.value
        )
        return pa.array(cell_ids, mask=cell_ids < 0)

    def assign_batch(vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [assign_slice(batch_slice) for batch_slice in slice_batches([vectors])]
        )

    return F.arrow_udf(assign_batch, "int")("embedding")


def assign_cells(
    entries: DataFrame, assignment_centres: np.ndarray, centres: np.ndarray
) -> DataFrame:
    """Return the valid entries with ``cell`` and ``distance`` columns added.

    Cells are assigned using ``assignment_centres``; distances are measured to ``centres``.
    """
    centres_bc = entries.sparkSession.sparkContext.broadcast(
        (assignment_centres, centres)
    )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assignment_centres, centres = centres_bc.value
        for batch in batches:
            valid_rows, points = filter_and_normalize_embeddings(
                batch, centres.shape[1]
            )
            cell_ids = nearest_centre(points, assignment_centres)
            distances = np.linalg.norm(points - centres[cell_ids], axis=1)
            valid_rows = valid_rows.append_column("cell", pa.array(cell_ids))
            yield valid_rows.append_column("distance", pa.array(distances))

    return entries.mapInArrow(
        assign_partition, f"{schema_to_ddl(entries.schema)}, cell int, distance double"
    )


def _update_centres(
    vectors: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one iteration; return cell means and the fraction reassigned since ``prev_centres``."""
    num_cells, dimensions = centres.shape
    # Layout of each cell's totals: row count, reassigned count, then the vector sum.
    width = 2 + dimensions
    centres_bc = vectors.sparkSession.sparkContext.broadcast((centres, prev_centres))

    def sum_by_cell(
        partials: Iterable[tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_cells, width))
        for cell_ids, values in partials:
            flat_idx = (
                cell_ids.astype(int)[:, None] * width + np.arange(width)
            ).ravel()
            totals += np.bincount(flat_idx, values.ravel(), totals.size).reshape(
                totals.shape
            )
        non_empty = np.flatnonzero(totals[:, 0])
        yield pa.record_batch(
            {"cell": non_empty, "totals": to_vectors(totals[non_empty], np.float64)}
        )

    def assign_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        centres, prev_centres = centres_bc.value
        _, points = filter_and_normalize_embeddings(batch, dimensions)
        cell_ids = nearest_centre(points, centres)
        prev_cell_ids = (
            cell_ids
            if prev_centres is centres
            else nearest_centre(points, prev_centres)
        )
        return cell_ids, np.column_stack(
            [np.ones(len(cell_ids)), cell_ids != prev_cell_ids, points]
        )

    def unpack_totals(rows: ArrowRows) -> tuple[np.ndarray, np.ndarray]:
        return rows["cell"].to_numpy(), to_matrix(rows["totals"], width)

    schema = "cell bigint, totals array<double>"
    partials = vectors.select("embedding").mapInArrow(
        lambda batches: sum_by_cell(map(assign_batch, slice_batches(batches))), schema
    )
    merged = partials.repartition("cell").mapInArrow(
        lambda batches: sum_by_cell(map(unpack_totals, batches)), schema
    )
    non_empty, totals = unpack_totals(merged.toArrow())
    # An empty cell keeps its centre.
    means = centres.copy()
    means[non_empty] = totals[:, 2:] / totals[:, :1]
    return means, totals[:, 1].sum() / max(totals[:, 0].sum(), 1)
