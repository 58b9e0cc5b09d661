"""Helpers for building column expressions."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def sql_string_literal(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal, also preventing ``${...}`` substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def collect_list_ordered(value_col: str, order_by: str = "rank") -> Column:
    """Collect a column into an array sorted by ``order_by`` ascending. Groups must be bounded."""
    return F.expr(
        f"sort_array(collect_list(struct({order_by}, {value_col} AS item))).item"
    )


def percentiles(value_col: str, percents: Sequence[int], unit: str) -> list[Column]:
    """Build percentile aggregates named like ``p50_ms`` from one sketch with 0.1% rank error."""
    fractions = ", ".join(f"{percent / 100}D" for percent in percents)
    sketch = f"percentile_approx({value_col}, array({fractions}), 1000)"
    return [
        F.expr(f"{sketch}[{i}] AS p{percent}_{unit}")
        for i, percent in enumerate(percents)
    ]
