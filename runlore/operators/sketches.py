"""Approximate frequent-item (heavy hitter) detection that avoids shuffling rare values."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-task sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 256


def estimate_frequent_items(df: DataFrame, item_expr: str, support: float) -> DataFrame:
    """Find a SQL expression's frequent values: ``item``, estimated ``count`` and exact ``total``.

    The count error is below ``support * total / 4``, with at most half coming from the per-group
    sketches and half from top-k truncation. Every value with a relative frequency of at least
    ``support`` is therefore returned, and none with a frequency below ``support / 2``.
    """
    top_k = math.ceil(8 / support)
    return (
        df.selectExpr(
            f"{item_expr} AS item", f"spark_partition_id() % {MERGE_GROUPS} AS part"
        )
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k(item, {top_k}, {4 * top_k}) AS top"),
            F.expr("count(*) AS n"),
        )
        .selectExpr("flatten(collect_list(top)) AS tops", "sum(n) AS total")
        .selectExpr("inline(tops)", "total")
        .groupBy("item")
        .agg(F.expr("sum(count) AS count"), F.expr("max(total) AS total"))
        .filter(f"count >= {0.75 * support}D * total")
    )
