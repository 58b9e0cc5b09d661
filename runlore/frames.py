"""Generic utilities for materializing, counting, sizing and creating DataFrames."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runlore.session import new_temp_path, get_shared_dir
from runlore.sources.storage import Folder

# Minimum on-disk input size that justifies the overhead of launching a task.
MIN_TASK_BYTES = 64 << 10
# Above this on-disk input size per core, file splits already provide enough parallelism.
SPLIT_BYTES = 32 << 20


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet so that join planning has accurate size statistics.

    The data is written to a dedicated temporary directory that is deleted on application exit.
    """
    spark = rows.sparkSession
    rows.write.parquet(temp_path := new_temp_path(spark))
    Folder(spark, temp_path).remove_at_exit()
    return spark.read.schema(rows.schema).parquet(temp_path)


class RowCounter:
    """Counts rows matching a predicate during an action, avoiding a second pass."""

    def __init__(self, rows: DataFrame, where: str = "true"):
        self._observation = Observation()
        self.rows = rows.observe(
            self._observation, F.expr(f"count_if({where}) AS row_count")
        )

    @property
    def count(self) -> int:
        """The number of matching rows, available once an action on ``rows`` has completed."""
        return self._observation.get["row_count"]


def materialize_with_count(
    rows: DataFrame, where: str = "true"
) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the number of rows matching ``where``."""
    counter = RowCounter(rows, where)
    return materialize(counter.rows), counter.count


def stage_with_count(rows: DataFrame, where: str = "true") -> tuple[DataFrame, int]:
    """Like ``stage``, but also return the number of rows matching ``where``."""
    counter = RowCounter(rows, where)
    return stage(counter.rows), counter.count


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without executing the query."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def ensure_parallelism(
    rows: DataFrame, task_bytes: int = MIN_TASK_BYTES, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Repartition an input with few splits across cores before expensive per-row processing."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    if not task_bytes < size_bytes < cores * split_bytes:
        return rows
    return rows.repartition(min(cores, math.ceil(size_bytes / task_bytes)))


def to_arrow(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    """Convert a small sequence of rows to an Arrow table."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(to_arrow(rows, schema), schema)
