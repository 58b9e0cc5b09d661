"""Top-k nearest-neighbour search parameters and per-task execution."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlore.functions.vectors import (
    ArrowRows,
    row_blocks,
    filter_and_normalize_embeddings,
)
from runlore.operators.ranking import first_per_group, top_n_per_group
from runlore.schemas import schema_to_ddl

FULL_PRECISION_DECIMALS = 12
_NO_PAIRS = np.empty(0, int), np.empty(0, int), np.empty(0)

# Maps each query vector to a row of cell IDs to probe, padded with -1.
Route = Callable[[np.ndarray], np.ndarray]
# Entries (without embeddings), query indices and scores, with one element per hit.
_SearchResult = tuple[pa.Table, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TopKSearch:
    """Find the top ``k`` entries per query by cosine similarity of their ``embedding`` columns.

    A query's ``k`` column can lower the limit. Scores are rounded to ``decimals``, and ties are
    broken by ascending ``entry_key``. With ``one_per_group``, hits are deduplicated on the first
    column of that key, keeping the highest-scoring entry.
    """

    query_key: str
    entry_key: tuple[str, ...]
    dimensions: int
    k: int
    decimals: int = 6
    one_per_group: bool = False

    def narrowed(self, queries: DataFrame) -> DataFrame:
        """Select only the query data needed for the search, which bounds the row size."""
        k_expr = "k" if "k" in queries.columns else f"{self.k} AS k"
        embedding_expr = f"slice(embedding, 1, {self.dimensions + 1}) AS embedding"
        return queries.selectExpr(self.query_key, k_expr, embedding_expr).filter(
            "k >= 1"
        )

    def hit_columns(self, queries: DataFrame, entries: DataFrame) -> str:
        """Return the DDL schema of ``hits``: query key, ``k``, entry columns and score."""
        query_df = queries.select(self.query_key, "k")
        entry_df = entries.drop("embedding")
        return f"{schema_to_ddl(query_df.schema)}, {schema_to_ddl(entry_df.schema)}, score double"

    def hits(
        self,
        queries: pa.Table,
        entry_batches: Iterable[ArrowRows],
        route: Route | None = None,
    ) -> pa.Table:
        """Return the top entries for each query across one or more batches of entries.

        Only one batch and the top hits so far are held in memory. With a ``route``, each query is
        compared only with entries whose ``cell`` it probes.
        """
        queries, query_vectors = filter_and_normalize_embeddings(
            queries, self.dimensions
        )
        queries = queries.select([self.query_key, "k"])
        queries_by_cell = None if route is None else _rows_by_cell(route(query_vectors))
        # Each query's k-th best score so far, used as the minimum score for later hits.
        thresholds = np.full(len(queries), -np.inf)
        buffer: list[_SearchResult] = []
        for batch in entry_batches:
            buffer.append(
                self._best_pairs(
                    query_vectors, thresholds, pa.table(batch), queries_by_cell
                )
            )
            if sum(len(query_idx) for _, query_idx, _ in buffer) > 2 * self.k * len(
                queries
            ):
                matches, query_idx, scores = self._merged(buffer)
                buffer, counts = [(matches, query_idx, scores)], np.bincount(
                    query_idx, minlength=len(queries)
                )
                thresholds[counts == self.k] = scores[
                    counts.cumsum()[counts == self.k] - 1
                ]
        matches, query_idx, scores = self._merged(buffer)
        matched_queries = queries.take(query_idx)
        rank = np.arange(1, len(query_idx) + 1) - np.searchsorted(query_idx, query_idx)
        return pa.table(
            [*matched_queries.columns, *matches.columns, pa.array(scores)],
            [*matched_queries.column_names, *matches.column_names, "score"],
        ).filter(rank <= matched_queries["k"].to_numpy())

    def rank(self, hits: DataFrame) -> DataFrame:
        """Merge per-task hits into the top ``k`` for each query and add a 1-based ``rank``."""
        order = [F.desc("score"), *self.entry_key]
        if self.one_per_group:
            hits = first_per_group(hits, [self.query_key, self.entry_key[0]], order)
        return (
            top_n_per_group(hits, [self.query_key], order, self.k)
            .filter("rank <= k")
            .drop("k")
        )

    def _best_pairs(
        self,
        query_vectors: np.ndarray,
        thresholds: np.ndarray,
        entries: pa.Table,
        queries_by_cell: dict[int, np.ndarray] | None,
    ) -> _SearchResult:
        """Return the top hits for each query within one batch of entries."""
        entries, vectors = filter_and_normalize_embeddings(entries, self.dimensions)
        key_order, groups = self._key_order(entries)
        if queries_by_cell is None:
            full_scan = np.arange(len(query_vectors)), np.arange(len(vectors))
            scans = [full_scan] if len(vectors) else []
        else:
            entries_by_cell = _rows_by_cell(entries["cell"].to_numpy()[key_order, None])
            scans = [
                (queries_by_cell[c], entries_by_cell[c])
                for c in entries_by_cell
                if c in queries_by_cell
            ]
        pairs = [_NO_PAIRS]
        for query_rows, entry_rows in scans:
            entry_vectors = vectors[key_order[entry_rows]]
            entry_groups = None if groups is None else groups[entry_rows]
            for block in row_blocks(len(query_rows), len(entry_rows)):
                block_rows = query_rows[block]
                cosines = query_vectors[block_rows] @ entry_vectors.T
                has_candidates = (
                    cosines.max(axis=1) >= thresholds[block_rows] - 10.0**-self.decimals
                )
                if not has_candidates.all():
                    block_rows = block_rows[has_candidates]
                    cosines = cosines[has_candidates]
                query_idx, entry_idx, scores = self._best_in(cosines, entry_groups)
                mask = scores >= thresholds[block_rows[query_idx]]
                pairs.append(
                    (
                        block_rows[query_idx[mask]],
                        entry_rows[entry_idx[mask]],
                        scores[mask],
                    )
                )
        query_idx, entry_idx, scores = self._leaders(
            *map(np.concatenate, zip(*pairs)), groups
        )
        return (
            entries.drop_columns("embedding").take(key_order[entry_idx]),
            query_idx,
            scores,
        )

    def _merged(self, partial_results: list[_SearchResult]) -> _SearchResult:
        """Merge per-batch results, keeping the top ``k`` hits for each query."""
        if len(partial_results) == 1:
            return partial_results[0]
        tables, idx_parts, score_parts = zip(*partial_results)
        order, groups = self._key_order(entries := pa.concat_tables(tables))
        query_idx = np.concatenate(idx_parts)[order]
        scores = np.concatenate(score_parts)[order]
        query_idx, entry_idx, scores = self._leaders(
            query_idx, np.arange(len(query_idx)), scores, groups
        )
        return entries.take(order[entry_idx]), query_idx, scores

    def _key_order(self, entries: pa.Table) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the indices that sort entries by key, and any group IDs in the same order."""
        order = pc.sort_indices(
            entries, [(c, "ascending") for c in self.entry_key]
        ).to_numpy()
        if not self.one_per_group or not len(entries):
            return order, None
        return (
            order,
            pc.rank(entries[self.entry_key[0]], tiebreaker="dense").to_numpy()[order],
        )

    def _best_in(
        self, cosines: np.ndarray, groups: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Select top hits from a query-by-entry similarity matrix with entries sorted by key."""
        candidate_scores = cosines
        if groups is not None:
            candidate_scores = np.maximum.reduceat(
                cosines, np.unique(groups, return_index=True)[1], axis=1
            )
        k = min(self.k, candidate_scores.shape[1])

        # Only sort pairs that could round to at least the query's k-th best score.
        cutoff = (
            np.partition(candidate_scores, -k, axis=1)[:, -k] - 10.0**-self.decimals
        )
        query_idx, entry_idx = np.divmod(
            np.flatnonzero(cosines >= cutoff[:, None]), cosines.shape[1]
        )
        scores = _round_half_up(cosines[query_idx, entry_idx], self.decimals)
        return self._leaders(query_idx, entry_idx, scores, groups)

    def _leaders(
        self,
        query_idx: np.ndarray,
        entry_idx: np.ndarray,
        scores: np.ndarray,
        groups: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Select the top ``k`` scored pairs for each query."""
        order = np.lexsort((entry_idx, -scores, query_idx))
        if groups is not None:
            pairs = np.stack([query_idx, groups[entry_idx].astype(int)])[:, order]
            first_in_group = np.unique(pairs, axis=1, return_index=True)[1]
            order = order[np.sort(first_in_group)]

        sorted_query_idx = query_idx[order]
        rank = np.arange(len(sorted_query_idx)) - np.searchsorted(
            sorted_query_idx, sorted_query_idx
        )
        top_k = order[rank < self.k]
        return query_idx[top_k], entry_idx[top_k], scores[top_k]


def _rows_by_cell(cells: np.ndarray) -> dict[int, np.ndarray]:
    """Map each cell ID in a matrix to the indices of the rows containing it, in ascending order."""
    order = cells.argsort(axis=None, kind="stable")
    cell_ids, counts = np.unique(cells, return_counts=True)
    return dict(
        zip(cell_ids.tolist(), np.split(order // cells.shape[1], counts.cumsum()))
    )


def _round_half_up(values: np.ndarray, decimals: int) -> np.ndarray:
    """Round half away from zero, as in SQL, with a tolerance for floating-point error."""
    scale = 10.0**decimals
    return (
        np.sign(values) * np.floor((np.abs(values) + 1e-15) * scale + 0.5) / scale + 0.0
    )
