"""Inverted file (IVF) index: entries are partitioned into cells, and each query probes a subset.

By default, n entries use sqrt(n) cells. The number of cells to probe (nprobe) is estimated once at
build time, so a query's results depend only on the index, never on the other queries.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from runlore.batches import (
    slice_batches,
    configure_arrow_batch_size,
    serialize_partitions,
    unpacked,
)
from runlore.frames import create_local_dataframe, materialize, stage, stage_with_count
from runlore.functions.vectors import (
    row_blocks,
    to_matrix,
    normalize_rows,
    filter_and_normalize_embeddings,
)
from runlore.operators.clustering import (
    nearest_cell,
    sample_initial_centres,
    fit_centres,
    nearest_centre,
)
from runlore.operators.matching import Route, TopKSearch
from runlore.operators.ranking import first_per_group, top_n_per_group
from runlore.schemas import schema_to_ddl

log = logging.getLogger(__name__)

# Target maximum number of rows on each side (queries and entries) of a tile.
TILE_ROWS = 16_384
TILES_PER_TASK = 4
# Minimum number of comparisons that justifies the overhead of launching a task.
MIN_TASK_PAIRS = 1_000_000
# Per-task memory budget for queries: a vector element or probed cell costs 1, a hit costs more.
BLOCK_NUMBERS, NUMBERS_PER_HIT = 1 << 22, 32
# Minimum number of tasks that scan a large index for each query block.
MIN_LANES = 4
_TILE = ["query_part", "entry_part"]
_CELLS = "cell int, centre array<double>, depth int"
# nprobe estimation: entries sampled as queries, target recall, and neighbours per query.
TRIALS, TRIAL_RECALL, TRIAL_HITS = 128, 0.98, 8


class Cells(NamedTuple):
    """Cell centres and the number of cells to probe (``depth``), estimated from sample queries."""

    centres: np.ndarray
    depth: int = 1

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        row_count: int,
        dimensions: int,
        cells: int | None = None,
    ) -> Self:
        """Fit cells to ``row_count`` rows with an ``embedding``, scanning them several times."""
        cells = cells or max(1, math.isqrt(row_count))
        samples = sample_initial_centres(vectors, row_count, dimensions, cells + TRIALS)
        centres = fit_centres(vectors, samples[:cells])
        return cls(centres, _estimate_nprobe(vectors, centres, samples[-TRIALS:]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the cells to a new Parquet table."""
        rows = [
            (cell, centre, self.depth)
            for cell, centre in enumerate(self.centres.tolist())
        ]
        create_local_dataframe(spark, rows, _CELLS).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load cells from a Parquet table."""
        rows = spark.read.schema(_CELLS).parquet(path).toArrow().sort_by("cell")
        return cls(
            to_matrix(rows["centre"], len(rows["centre"][0])), rows["depth"][0].as_py()
        )


@dataclass(frozen=True)
class CellIndex:
    """IVF index holding the fitted cells and each entry's ``cell`` (null for invalid vectors)."""

    entries: DataFrame
    cells: Cells

    @classmethod
    def build(
        cls, entries: DataFrame, dimensions: int, cells: int | None = None
    ) -> Self:
        """Fit cells and stage each entry with its assigned cell. Scans ``entries`` repeatedly."""
        fitted = Cells.fit(entries, entries.count(), dimensions, cells)
        return cls(
            stage(entries.withColumn("cell", nearest_cell(entries, fitted.centres))),
            fitted,
        )

    def save(self, path: str) -> Self:
        """Write the index to a new path, partitioned by cell, and return the reloaded index."""
        spark = self.entries.sparkSession
        # Rebalance to write few files per cell while still splitting large cells across tasks.
        self.entries.hint("rebalance", "cell").write.partitionBy("cell").parquet(
            f"{path}/entries"
        )
        self.cells.save(spark, f"{path}/cells")
        return self.load(spark, path, schema_to_ddl(self.entries.schema))

    @classmethod
    def load(cls, spark: SparkSession, path: str, columns: str) -> Self:
        """Load a saved index, reading its entries with the DDL schema ``columns``."""
        entries = spark.read.schema(columns).parquet(f"{path}/entries")
        return cls(entries, Cells.load(spark, f"{path}/cells"))

    def select(self, *columns: str) -> Self:
        """Return a copy of the index whose hits include only the given entry columns."""
        selected_columns = dict.fromkeys([*columns, "cell", "embedding"])
        return replace(self, entries=self.entries.select(*selected_columns))

    def search(
        self, queries: DataFrame, search: TopKSearch, depth: int | None = None
    ) -> DataFrame:
        """Return each query's ranked hits from its nearest cells, with exact scores.

        A query probes ``depth`` cells, or more if they contain fewer than k entries. The default is
        the estimated depth, but at least sqrt(c) + 2 of c cells, since real queries are further
        from the entries than the sample queries were. Unprobed cells are pruned from the scan.
        """
        entries = self.entries.filter("cell IS NOT NULL")
        sizes = self._sizes(self.entries)
        depth = depth or max(self.cells.depth, math.ceil(math.sqrt(len(sizes))) + 2)
        route = self._route(sizes, depth, search.k)
        staged_queries, query_count = stage_with_count(search.narrowed(queries))
        probe_counts = self._visitors(staged_queries, route)
        if not probe_counts[sizes > 0].all():
            entries = entries.filter(_build_cell_predicate(probe_counts > 0))
        if (
            is_skewed := (probe_counts > 0) & (sizes > max(TILE_ROWS, 8 * sizes.mean()))
        ).any():
            capped_entries = stage(
                _limit_duplicate_vectors(
                    entries.filter(_build_cell_predicate(is_skewed)), search
                )
            )
            entries = entries.filter(
                f"NOT {_build_cell_predicate(is_skewed)}"
            ).unionByName(capped_entries)
            sizes = np.where(is_skewed, self._sizes(capped_entries), sizes)
        log.info("The search compares %d pairs.", pair_count := probe_counts @ sizes)
        num_shards = max(1, math.ceil(sizes[probe_counts > 0].sum() / TILE_ROWS))
        if num_shards > 1 and len(sizes) > 1:
            cost_per_query = (
                search.dimensions + min(depth, len(sizes)) + NUMBERS_PER_HIT * search.k
            )
            num_blocks = math.ceil(query_count * cost_per_query / BLOCK_NUMBERS)
            return search.rank(
                _search_streamed_shards(
                    staged_queries, entries, search, route, num_blocks, num_shards
                )
            )
        parallelism = staged_queries.sparkSession.sparkContext.defaultParallelism
        num_blocks = math.ceil(
            max(
                1,
                query_count / TILE_ROWS,
                min(parallelism, pair_count / MIN_TASK_PAIRS),
            )
        )
        return search.rank(
            _search_tiles(
                staged_queries, entries, search, route, num_blocks, num_shards
            )
        )

    def _sizes(self, entries: DataFrame) -> np.ndarray:
        return self._per_cell(entries.filter("cell IS NOT NULL"), "count(*)")

    def _visitors(self, queries: DataFrame, route: Route) -> np.ndarray:
        """Count the queries that probe each cell."""
        num_cells, dimensions = self.cells.centres.shape

        def count_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            probe_counts = np.zeros(num_cells, int)
            for batch in slice_batches(batches):
                probes = route(filter_and_normalize_embeddings(batch, dimensions)[1])
                probe_counts += np.bincount(probes[probes >= 0], minlength=num_cells)
            yield pa.record_batch(
                {"cell": np.arange(num_cells), "visitors": probe_counts}
            )

        partial_counts = queries.select("embedding").mapInArrow(
            count_probes, "cell bigint, visitors bigint"
        )
        return self._per_cell(partial_counts, "sum(visitors)")

    def _per_cell(self, rows: DataFrame, agg_expr: str) -> np.ndarray:
        cell_ids, totals = rows.groupBy("cell").agg(F.expr(agg_expr)).toArrow().columns
        return np.bincount(
            cell_ids.to_numpy(), totals.to_numpy(), len(self.cells.centres)
        )

    def _route(self, sizes: np.ndarray, depth: int, k: int) -> Route:
        """Build a function that maps each query vector to its nearest non-empty cells."""
        cell_ids = np.flatnonzero(sizes).astype(np.int32)
        non_empty_cells = (
            cell_ids,
            sizes[cell_ids],
            normalize_rows(self.cells.centres[cell_ids]),
        )
        cells_bc = self.entries.sparkSession.sparkContext.broadcast(non_empty_cells)
        max_probes = min(max(depth, k), len(cell_ids))

        def route(vectors: np.ndarray) -> np.ndarray:
            cell_ids, sizes, centres = cells_bc.value
            probes = np.empty((len(vectors), max_probes), np.int32)
            for block in row_blocks(len(vectors), len(cell_ids)) if max_probes else ():
                distances = -(vectors[block] @ centres.T).round(12)
                nearest = np.argpartition(distances, max_probes - 1, axis=1)[
                    :, :max_probes
                ]
                order = np.take_along_axis(distances, nearest, 1).argsort(axis=1)
                nearest = np.take_along_axis(nearest, order, 1)
                needs_candidates = sizes[nearest].cumsum(axis=1) - sizes[nearest] < k
                is_probed = (np.arange(max_probes) < depth) | needs_candidates
                probes[block] = np.where(is_probed, cell_ids[nearest], -1)
            return probes

        return route


def _search_streamed_shards(
    queries: DataFrame,
    entries: DataFrame,
    search: TopKSearch,
    route: Route,
    num_blocks: int,
    num_shards: int,
) -> DataFrame:
    """Search a large index: each task keeps a query block in memory and streams the entry shards.

    A query's cells span more shards as the index grows, so queries are not replicated per shard.
    Both sides are shuffled and stored once, and the shards are reread for every block. Shards are
    coalesced into a few partitions, each of which yields at most k hits per query.
    """
    spark = queries.sparkSession
    configure_arrow_batch_size(spark)
    num_partitions = max(
        MIN_LANES, math.ceil(spark.sparkContext.defaultParallelism / num_blocks)
    )
    # Range partitioning keeps small cells together and splits skewed cells across shards.
    entry_shards = stage(
        serialize_partitions(
            entries.repartitionByRange(num_shards, "cell", *search.entry_key), "shelf"
        )
    )
    # The checkpoint keeps one block per partition; the join hint avoids a broadcast via the driver.
    query_blocks = serialize_partitions(
        queries.repartition(num_blocks), "asking"
    ).withColumn("block", F.spark_partition_id())
    joined = entry_shards.coalesce(num_partitions).crossJoin(
        materialize(query_blocks).hint("shuffle_replicate_nl")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            zip(batch["block"], batch["asking"], batch["shelf"]) for batch in batches
        )
        for _, block_rows in groupby(chain.from_iterable(rows), itemgetter(0)):
            _, query_block, first_shard = next(block_rows)
            shards = chain([first_shard], map(itemgetter(2), block_rows))
            yield from search.hits(
                unpacked(query_block), map(unpacked, shards), route
            ).to_batches()

    return joined.mapInArrow(search_partition, search.hit_columns(queries, entries))


def _search_tiles(
    queries: DataFrame,
    entries: DataFrame,
    search: TopKSearch,
    route: Route,
    num_blocks: int,
    num_shards: int,
) -> DataFrame:
    """Search a single shard or cell by cogrouping each (query block, shard) pair into a tile.

    Comparisons dominate the cost, so tasks are sized by tile count rather than bytes.
    """
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_buckets = {"query": num_blocks, "entry": num_shards}
    num_tiles = num_blocks * num_shards
    num_tasks = max(min(2 * num_tiles, parallelism), num_tiles // TILES_PER_TASK)

    def group_by_tile(
        rows: DataFrame, key: Sequence[str], side: str, other_side: str
    ) -> GroupedData:
        """Hash each row into a bucket and replicate it for every bucket of the other side."""
        tiled = rows.selectExpr(
            "*",
            f"int(pmod(xxhash64({', '.join(key)}), {num_buckets[side]})) AS {side}_part",
            f"explode(sequence(0, {num_buckets[other_side] - 1})) AS {other_side}_part",
        )
        return tiled.repartition(num_tasks, *_TILE).groupBy(_TILE)

    def search_tile(tile_queries: pa.Table, tile_entries: pa.Table) -> pa.Table:
        return search.hits(tile_queries, [tile_entries.drop_columns(_TILE)], route)

    cogrouped = group_by_tile(queries, [search.query_key], "query", "entry").cogroup(
        group_by_tile(entries, search.entry_key, "entry", "query")
    )
    return cogrouped.applyInArrow(search_tile, search.hit_columns(queries, entries))


def _estimate_nprobe(
    vectors: DataFrame, centres: np.ndarray, sample_queries: np.ndarray
) -> int:
    """Estimate how many cells the sample queries must probe to reach ``TRIAL_RECALL``."""
    centres_bc = vectors.sparkSession.sparkContext.broadcast(centres)

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            _, points = filter_and_normalize_embeddings(batch, sample_queries.shape[1])
            cosines = (sample_queries @ points.T).round(9)
            cosines[cosines >= 1] = -np.inf
            top_k = np.argsort(-cosines, axis=1)[:, :TRIAL_HITS]
            query_idx = np.repeat(np.arange(len(sample_queries)), top_k.shape[1])
            entry_idx = top_k.ravel()
            cell_ids = nearest_centre(points[entry_idx], centres_bc.value)
            yield pa.record_batch(
                {
                    "trial": query_idx,
                    "cosine": cosines[query_idx, entry_idx],
                    "cell": cell_ids,
                }
            )

    candidates = vectors.select("embedding").mapInArrow(
        find_neighbours, "trial bigint, cosine double, cell int"
    )
    ground_truth = top_n_per_group(
        candidates, ["trial"], [F.desc("cosine"), "cell"], TRIAL_HITS
    ).toArrow()
    cell_ranks = np.argsort(np.argsort(-sample_queries @ centres.T, axis=1), axis=1)
    probe_ranks = cell_ranks[
        ground_truth["trial"].to_numpy(), ground_truth["cell"].to_numpy()
    ]
    return (
        1 + math.ceil(np.quantile(probe_ranks, TRIAL_RECALL)) if len(probe_ranks) else 1
    )


def _build_cell_predicate(cells: np.ndarray) -> str:
    return (
        f"cell IN ({', '.join(map(str, np.flatnonzero(cells)))})"
        if cells.any()
        else "false"
    )


def _limit_duplicate_vectors(entries: DataFrame, search: TopKSearch) -> DataFrame:
    """Keep the ``k`` entries with the lowest keys per distinct vector; no others can be hits."""
    # A 128-bit fingerprint sorts much faster than the vector itself.
    vector_hashes = [F.expr(f"xxhash64({seed}, embedding)") for seed in (0, 1)]
    if search.one_per_group:
        entries = first_per_group(
            entries, [*vector_hashes, search.entry_key[0]], search.entry_key
        )
    return top_n_per_group(entries, vector_hashes, search.entry_key, search.k).drop(
        "rank"
    )
