"""Exact top-k vector search, with one KD-tree per shard.

Candidates are hash-partitioned into shards and queries into blocks, and each task searches one
shard for one block. Shards are searched in rounds that grow eightfold. Each query's kth score is
the lower bound for the next round, pruning the trees from the start and filtering out hits that
cannot reach the top k. A query thus yields about 7 * k hits per round, whatever the shard count.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlore.frames import stage, stage_with_count
from runlore.llm.kd_tree import InnerProduct, KDTree, Metric
from runlore.operators.ranking import top_n_per_group

WAVE_GROWTH = 8
_HIT_COLUMNS = ["query_id", "vec_id", "score"]


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = InnerProduct,
    shard_rows: int = 15_000,
    block_rows: int = 15_000,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` candidates.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
    its own id, and ties go to the smaller id. Scores are doubles, so they are exact for integers
    below 2^53. Rows with a null id or vector, or a null or non-finite component, are dropped.
    Shorter vectors are zero-padded. Rows are deduplicated, and a query id with several vectors
    uses the lexicographically smallest.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    points, point_count = stage_with_count(_filter_valid_vectors(candidates).distinct())
    query_vectors = _filter_valid_vectors(queries).groupBy(F.expr("vec_id AS query_id"))
    query_vectors, query_count = stage_with_count(
        query_vectors.agg(F.expr("min(vector) AS vector"))
    )
    num_shards = max(1, math.ceil(point_count / shard_rows))
    num_blocks = max(1, math.ceil(query_count / block_rows))
    points = points.selectExpr(
        "*",
        f"int(pmod(xxhash64(vec_id, vector), {num_shards})) AS shard",
        f"explode(sequence(0, {num_blocks - 1})) AS block",
    )
    query_vectors = query_vectors.selectExpr(
        "*", f"int(pmod(xxhash64(query_id), {num_blocks})) AS block"
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return pa.table(
                [np.zeros(0, dtype) for dtype in (int, int, float)], _HIT_COLUMNS
            )
        vectors = _to_matrix(
            pa.chunked_array(shard["vector"].chunks + block["vector"].chunks)
        )
        tree = KDTree(shard["vec_id"].to_numpy(), vectors[: len(shard)])
        ids = block["query_id"].to_numpy()
        cutoffs = block["floor"].fill_null(-np.inf).to_numpy()
        query, hit, score = tree.search(ids, vectors[len(shard) :], cutoffs, k, metric)
        mask = (score > cutoffs[query]) | (
            hit < block["floor_id"].fill_null(0).to_numpy()[query]
        )
        return pa.table([ids[query], hit, score], _HIT_COLUMNS).filter(mask)

    def search_shard_range(
        first: int, last: int, round_queries: DataFrame
    ) -> DataFrame:
        point_groups = points.filter(f"shard BETWEEN {first} AND {last}").groupBy(
            "shard", "block"
        )
        replicated = round_queries.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS shard"
        )
        cogrouped = point_groups.cogroup(replicated.groupBy("shard", "block"))
        return cogrouped.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )

    def select_top_hits(hits: DataFrame) -> DataFrame:
        return stage(
            top_n_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
        )

    unbounded = query_vectors.selectExpr(
        "*", "double(NULL) AS floor", "bigint(NULL) AS floor_id"
    )
    top_hits = select_top_hits(search_shard_range(0, 0, unbounded))
    next_shard = 1
    while next_shard < num_shards:
        cutoffs = top_hits.filter(f"rank = {k}").selectExpr(
            "query_id", "score floor", "vec_id floor_id"
        )
        stop = min(num_shards, next_shard * WAVE_GROWTH)
        hits = search_shard_range(
            next_shard, stop - 1, query_vectors.join(cutoffs, "query_id", "left")
        )
        top_hits = select_top_hits(top_hits.select(_HIT_COLUMNS).union(hits))
        next_shard = stop
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr(
        "bigint(vec_id) vec_id", "CAST(embedding AS array<double>) vector"
    )
    return typed.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(1, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
