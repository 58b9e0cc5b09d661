"""Utilities for processing Arrow data in batches whose size is independent of table size."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Tokens and matrices use many times more memory than their source rows.
SLICE_BYTES, SLICE_ROWS = 1 << 20, 2048


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the maximum Arrow batch size to ``BATCH_BYTES`` unless the session already sets it.

    Each task holds several off-heap copies of its batch, which is costly at Spark's default size.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def slice_batches[Rows: (pa.RecordBatch, pa.Array)](
    batches: Iterable[Rows],
) -> Iterator[Rows]:
    """Split batches into slices of at most ``SLICE_ROWS`` rows and ``SLICE_BYTES`` bytes.

    A single row that exceeds the byte limit is yielded intact.
    """
    for batch in batches:
        if len(batch) > SLICE_ROWS or (len(batch) > 1 and batch.nbytes > SLICE_BYTES):
            yield from slice_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        else:
            yield batch


def serialize_partitions(df: DataFrame, output_col: str) -> DataFrame:
    """Serialize each non-empty partition to one binary value in compressed Arrow IPC format.

    Each partition is loaded fully into memory, so its size must be bounded.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with pa.ipc.new_stream(
                sink, buffered_batches[0].schema, options=options
            ) as writer:
                writer.write_table(pa.Table.from_batches(buffered_batches))
            yield pa.record_batch({output_col: [sink.getvalue().to_pybytes()]})

    return df.mapInArrow(serialize_batches, f"{output_col} binary")


def unpacked(value: pa.BinaryScalar) -> pa.Table:
    """Deserialize a value produced by ``serialize_partitions`` into an Arrow table."""
    # Arrow's memory pool would otherwise retain memory from previously deserialized values.
    pa.default_memory_pool().release_unused()
    return pa.ipc.open_stream(value.as_buffer()).read_all()
