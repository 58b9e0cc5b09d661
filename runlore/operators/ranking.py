"""Skew-safe ranking operators that avoid processing a large group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlore.frames import materialize
from runlore.functions.columns import ColumnOrName

Order = Sequence[ColumnOrName]


def top_n_per_group(
    df: DataFrame, group_by: Sequence[ColumnOrName], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank`` column.

    Because the limit is a literal, Spark applies it in every task before the shuffle, so a hot
    key contributes at most ``n`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {n}")


def first_per_group(
    df: DataFrame, group_by: Sequence[ColumnOrName], order_by: Order
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_by, order_by, 1).drop("rank")


def top_n_rows(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the global top ``n`` rows with a 1-based ``rank`` column."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn("rank", rank)


def preview(df: DataFrame, columns: Sequence[str], n: int = 5) -> DataFrame:
    """Select ``columns`` and return the first ``n`` rows, sorted for a deterministic result."""
    return df.select(*columns).orderBy(*columns).limit(n)


def with_range_id(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition the rows about evenly and add a ``range_id`` that ascends with ``order_by``.

    Partition boundaries are sampled and nondeterministic, so use the result only once in a plan.
    """
    return df.repartitionByRange(*order_by).selectExpr(
        "*", "spark_partition_id() AS range_id"
    )


def with_global_row_number(
    df: DataFrame, order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based global row number without moving all rows to a single partition.

    Rows are sorted into range partitions and numbered within each. Only each partition's row count
    and minimum ID are collected, to offset its row numbers by the preceding partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS range_id",
            "monotonically_increasing_id() AS serial",
        )
    )
    stats = (
        sorted_df.groupBy("range_id")
        .agg(F.expr("count(*)"), F.expr("min(serial)"))
        .collect()
    )
    num_partitions = 1 + max((range_id for range_id, _, _ in stats), default=0)
    row_counts = [0] * num_partitions
    min_ids = [0] * num_partitions
    for range_id, row_count, min_id in stats:
        row_counts[range_id], min_ids[range_id] = row_count, min_id
    start_rows = accumulate(row_counts, initial=1)
    offsets = ", ".join(
        f"{start_row - min_id}L" for start_row, min_id in zip(start_rows, min_ids)
    )
    numbered_df = sorted_df.selectExpr(
        "*", f"serial + array({offsets})[range_id] AS {output_col}"
    )
    return numbered_df.drop("range_id", "serial")
