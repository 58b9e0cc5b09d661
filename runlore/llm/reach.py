"""Count the shingles of each document that also occur outside its connected component.

Shingles are shuffled as arrays rather than rows. Each block of documents deduplicates its shingles
and hash-partitions them into shards, which return those that occur in more than one component.
This limits skew: even a shingle in a third of all documents is shuffled only once per block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from runlore.frames import stage
from runlore.llm.shingles import hash_shingles
from runlore.llm.texts import iter_text_blocks, lengths_to_offsets

SHINGLES_PER_SHARD = 1_000_000


def compute_reach(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Compute the ``reach`` of each ``node`` from its ``text`` and ``component``."""

    def pack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, (block, block_texts) in enumerate(
            iter_text_blocks(batches), first_block_id
        ):
            sets = hash_shingles(block_texts, shingle_size)
            ids = {name: block[name].to_numpy() for name in ("node", "component")}
            ids = {
                name: np.repeat(values, [*map(len, sets)])
                for name, values in ids.items()
            }
            shingles = np.concatenate(sets).view(np.int64)
            yield _group_by_key(
                "block", np.full(len(shingles), block_id), shingle=shingles, **ids
            )

    array_ddl = "shingle array<bigint>, node array<bigint>, component array<bigint>"
    packed = stage(stage(texts).mapInArrow(pack_shingles, f"block bigint, {array_ddl}"))
    num_shingles = packed.selectExpr("coalesce(sum(size(node)), 0)").first()[0]
    num_shards = 1 + num_shingles // SHINGLES_PER_SHARD

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            shingle, component = _flatten_list_columns(row, "shingle", "component")
            shingle, low, high = _min_max_by_key(shingle, component, component)
            partials = _group_by_key(
                "shard", shingle % num_shards, shingle=shingle, low=low, high=high
            )
            yield partials.append_column(
                "block", pa.repeat(row["block"][0], len(partials))
            )

    def find_shared(partials: pa.Table) -> pa.Table:
        shingles, lows, highs = _flatten_list_columns(
            partials, "shingle", "low", "high"
        )
        unique_shingles, low, high = _min_max_by_key(shingles, lows, highs)
        block_ids = (
            partials["block"]
            .take(pc.list_parent_indices(partials["shingle"]))
            .to_numpy()
        )
        is_shared = np.isin(shingles, unique_shingles[low < high])
        return pa.table(
            _group_by_key("block", block_ids[is_shared], shingle=shingles[is_shared])
        )

    def count_shared(block: pa.Table, shared: pa.Table) -> pa.Table:
        shingle, node = _flatten_list_columns(block, "shingle", "node")
        is_shared = np.isin(shingle, *_flatten_list_columns(shared, "shingle"))
        return pa.table(
            list(np.unique(node[is_shared], return_counts=True)), ["node", "reach"]
        )

    array_ddl = "shingle array<bigint>, low array<bigint>, high array<bigint>"
    partials = packed.drop("node").mapInArrow(
        pre_aggregate, f"shard bigint, {array_ddl}, block bigint"
    )
    shared = partials.groupBy("shard").applyInArrow(
        find_shared, "block bigint, shingle array<bigint>"
    )
    cogrouped = (
        packed.drop("component").groupBy("block").cogroup(shared.groupBy("block"))
    )
    counts = cogrouped.applyInArrow(count_shared, "node bigint, reach bigint")
    return counts.groupBy("node").sum("reach").toDF("node", "reach")


def _flatten_list_columns(
    rows: pa.RecordBatch | pa.Table, *names: str
) -> list[np.ndarray]:
    return [pc.list_flatten(rows[name]).to_numpy() for name in names]


def _group_by_key(
    key_name: str, keys: np.ndarray, **values: np.ndarray
) -> pa.RecordBatch:
    """Return one row per key, with its values collected into list columns."""
    order = np.argsort(keys, kind="stable")
    keys, counts = np.unique(keys, return_counts=True)
    offsets = pa.array(lengths_to_offsets(counts), pa.int32())
    lists = {
        name: pa.ListArray.from_arrays(offsets, items[order])
        for name, items in values.items()
    }
    return pa.record_batch({key_name: keys, **lists})


def _min_max_by_key(
    keys: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each distinct key with the minimum of its ``lows`` and maximum of its ``highs``."""
    order = np.argsort(keys)
    keys, starts = np.unique(keys[order], return_index=True)
    return (
        keys,
        np.minimum.reduceat(lows[order], starts),
        np.maximum.reduceat(highs[order], starts),
    )
