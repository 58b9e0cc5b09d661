"""Row-by-row processing within a task, for parsers and tables that cannot be vectorised."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runlore.batches import BATCH_BYTES, configure_arrow_batch_size

BATCH_ROWS = 1000


def map_records(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterable[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition through ``transform`` as dictionaries; missing keys become null."""
    configure_arrow_batch_size(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for record in transform(_iter_records(batches)):
            buffer.append(record)
            size += sum(
                len(value)
                for value in record.values()
                if isinstance(value, str | bytes)
            )
            if len(buffer) >= BATCH_ROWS or size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(map_partition, schema_ddl)


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            yield from batch.slice(start, BATCH_ROWS).to_pylist()
