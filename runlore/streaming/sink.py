"""A ``foreachBatch`` sink that merges a stream into a keyed table."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from runlore.session import is_local_mode
from runlore.sources.keyed_table import KeyedTable

# State is retained for as long as late data may arrive, so store it on disk instead of the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Start queries one at a time, so that one cannot restore another's temporary config overrides.
_QUERY_START_LOCK = threading.Lock()


def start_merge_stream(
    table: KeyedTable,
    stream: DataFrame,
    merge: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``merge`` with each micro-batch and its ID, under the table's lease.

    ``every`` is the trigger interval, such as ``"1 minute"``. If set, the query runs until
    stopped; otherwise it processes the available data and terminates. The checkpoint is stored
    in the table's directory, so a restarted query resumes from it. A restart may replay a batch,
    so ``merge`` must be idempotent.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with table.lease(wait=True):
            merge(batch, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(merge_batch)
        .trigger(**trigger)
    )
    with _QUERY_START_LOCK, _use_state_store_settings(stream.sparkSession):
        return writer.start(checkpointLocation=f"{table.path}/_progress")


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings. A query copies the session config at startup."""
    overrides = {
        key: spark.conf.get(key, None) or value
        for key, value in STATE_STORE_SETTINGS.items()
    }
    if is_local_mode(spark):
        # State partitions are never coalesced, and each has its own database to open and commit.
        overrides["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
