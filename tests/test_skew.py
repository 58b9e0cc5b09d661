"""Test skew-handling operators and the query plans that rely on Spark to mitigate skew."""

import random
import re

import pytest
from pyspark.sql import functions as F

from runlore.cli import discover_queries
from runlore.frames import create_local_dataframe
from runlore.operators.causes import error_families
from runlore.operators.components import connected_components, links_by_shared_key
from runlore.operators.failures import failure_streaks
from runlore.operators.joins import lookup_join
from runlore.operators.ranking import with_global_row_number
from runlore.operators.trends import compute_peak_concurrency
from tests.support import (
    at,
    data_dir,
    get_physical_plan,
    settings,
    table,
    collect_sorted_tuples,
)

FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 16,
}


def _get_query_plan(spark, query_name):
    return get_physical_plan(discover_queries()[query_name](spark, data_dir("sf0.001")))


@pytest.mark.parametrize(
    ("how", "spread_by"), [("inner", "id"), ("left", "id"), ("left", "key")]
)
def test_lookup_join_distributes_hot_keys_and_matches_plain_join(spark, how, spread_by):
    key_expr = "CASE id % 5 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 7 END AS key"
    fact_df = spark.range(10_000, numPartitions=40).selectExpr("id", key_expr)
    dimension_df = spark.range(5_000).selectExpr("int(id) AS key", "-id AS value")
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        joined_df = lookup_join(fact_df, dimension_df, ["key"], spread_by, how)
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            fact_df.join(dimension_df, "key", how)
        )
        partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
        assert max(row["count"] for row in partition_sizes_df.collect()) < 3_000


def test_global_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(5_000).selectExpr("id", "nullif(least(id % 5, 2), 0) AS tied")
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        numbered_rows = collect_sorted_tuples(
            with_global_row_number(df, [F.desc("tied"), "id"], "n"), "n", "id"
        )
    assert numbered_rows == list(
        enumerate(sorted(range(5_000), key=lambda i: -min(i % 5, 2)), start=1)
    )


def test_failure_streaks_span_range_partitions(spark):
    statuses = ["FAILED"] * 500 + ["SUCCESS"] * 200 + ["TIMEDOUT", "CANCELLED"] * 150
    rows = [
        {"run_id": run_id, "status": status} for run_id, status in enumerate(statuses)
    ]
    runs_df = table(spark, "job_runs", rows, job_id=1, start_time=at())
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        streaks = collect_sorted_tuples(
            failure_streaks(runs_df), "first_run_id", "bad_runs", "recovery_seconds"
        )
    assert streaks == [(0, 500, 0), (700, 150, None)]


def test_peak_concurrency_counts_runs_across_range_partitions(spark):
    runs_df = spark.range(3_000).selectExpr(
        "id AS run_id",
        "1L AS job_id",
        "timestamp_micros(id) AS start_time",
        "timestamp_micros(2 * id + 1) AS end_time",
    )
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        peaks_df = compute_peak_concurrency(table(spark, "jobs", []), runs_df)
        actual = collect_sorted_tuples(
            peaks_df.selectExpr("started_runs", "peak_runs", "unix_micros(peak_time)")
        )
    assert actual == [(3_000, 1_500, 2_998)]


def test_long_error_messages_are_compared_without_truncation(spark):
    message_expr = "concat(repeat('word ', 50000), array('a z', 'b z', 'c y')[id]) AS error_message"
    families_df = error_families(spark.range(3).selectExpr(message_expr))
    assert collect_sorted_tuples(families_df, "family_size") == [(1,), (2,), (2,)]


@pytest.mark.parametrize("links_per_task", [5, 100_000])
def test_connected_components_of_chains_stars_and_pairs(spark, links_per_task):
    nodes = random.Random(1).sample(range(-(2**40), 2**40), 2_100)
    chain = nodes[:1_500]
    star = nodes[1_500:2_000]
    paired_nodes = nodes[2_000:]
    pairs = list(zip(paired_nodes[::2], paired_nodes[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *pairs,
        *pairs,
    ]
    labels_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint"), links_per_task
    )
    components = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(members for _, members in components) == sorted(
        map(sorted, [chain, star, *pairs])
    )


def test_hot_key_produces_linear_edge_count(spark):
    members_df = spark.range(1_000).selectExpr("id", "'same' AS key")
    assert links_by_shared_key(members_df, ["key"], "id").count() == 999


@pytest.mark.parametrize(
    "name",
    [
        "recent_runs",
        "top_errors",
        "job_type_summary",
        "markdown_tables",
        "chunk_changes",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, name):
    assert re.search(r"WindowGroupLimit .*Partial", _get_query_plan(spark, name))


def test_job_stats_scans_and_shuffles_runs_once(spark):
    plan = _get_query_plan(spark, "job_stats")
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (2, 1)


def test_column_pruning_and_predicate_pushdown(spark):
    assert "run_url" not in _get_query_plan(spark, "report_statistics_section")
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = _get_query_plan(spark, "recent_failures")
    assert "GreaterThanOrEqual(start_time" in plan and "EqualTo(status,FAILED)" in plan


@pytest.mark.parametrize(
    "name",
    ["report_recent_runs_section", "report_configuration_section", "chunk_on_newlines"],
)
def test_rendering_and_chunking_use_no_python_udfs(spark, name):
    assert not re.search("Python|InArrow|InPandas", _get_query_plan(spark, name))
