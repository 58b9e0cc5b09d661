"""Streaming aggregations for job statistics, failure alerts and hourly load.

None of them sets a watermark, because late data must always be counted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runlore.functions.columns import collect_list_ordered
from runlore.operators import requests, run_stats
from runlore.operators.ranking import top_n_per_group
from runlore.sources.keyed_table import KeyedTable
from runlore.streaming.sink import start_merge_stream

ALERT_THRESHOLD = 3


class StreamingJobStats:
    """Run counts, durations and the latest run for each job, with one state row per job."""

    def __init__(self, spark: SparkSession, path: str):
        counts_ddl = ", ".join(f"{name} bigint" for name in run_stats.COUNT_COLUMNS)
        schema = (
            f"job_id bigint, {counts_ddl}, avg_duration_sec double, min_duration_sec bigint, "
            "max_duration_sec bigint, last_run_id bigint, last_run_status string, "
            "last_run_start timestamp"
        )
        self.table = KeyedTable(spark, path, schema, ["job_id"])

    def read(self) -> DataFrame:
        """Return the job statistics as of the last completed batch."""
        return self.table.read()

    def follow(self, runs: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start aggregating a stream of runs. Each batch upserts only the affected jobs."""
        totals = runs.groupBy("job_id").agg(
            *run_stats.status_count_aggs(),
            *run_stats.duration_aggs(),
            run_stats.latest_run_agg("status"),
        )
        stats = totals.selectExpr(
            "* EXCEPT (newest)",
            "newest.run_id AS last_run_id",
            "newest.status AS last_run_status",
            "newest.start_time AS last_run_start",
        )
        return start_merge_stream(
            self.table, stats, lambda batch, _: self.table.upsert(batch), every
        )


class StreamingHourlyRequests:
    """Hourly request counts and latency. All request IDs are kept in state for deduplication."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "hour timestamp, requests bigint, avg_latency_ms double, max_latency_ms bigint"
        self.table = KeyedTable(spark, path, schema, ["hour"])

    def read(self) -> DataFrame:
        """Return the hourly statistics as of the last completed batch."""
        return self.table.read()

    def follow(
        self, request_log: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start aggregating a stream of logged requests."""
        timestamped = request_log.filter("request_time IS NOT NULL").select(
            "request_id", "request_time", "execution_duration_ms"
        )
        stats = (
            timestamped.mapInArrow(_deduplicate_within_batches, timestamped.schema)
            .dropDuplicates(["request_id"])
            .groupBy(requests.request_hour())
            .agg(
                *requests.load_and_latency(),
                F.expr("max(execution_duration_ms) max_latency_ms"),
            )
        )
        return start_merge_stream(
            self.table, stats, lambda batch, _: self.table.upsert(batch), every
        )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch, so that streaming deduplication shuffles fewer rows."""
    for batch in batches:
        yield batch.take(np.unique(batch["request_id"], return_index=True)[1])


class FailureAlerts:
    """One alert per job and day with three or more failed or timed-out runs.

    No streaming aggregate keeps only the earliest N values, and collecting all start times for
    a hot key would cause unbounded state. The state is therefore stored in the table: a count,
    the three earliest start times, and the last applied batch ID, which makes replays idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "job_id bigint, run_date date, owner string, bad_runs bigint, "
            "first_starts array<timestamp>, batch_id bigint"
        )
        self.table = KeyedTable(spark, path, schema, ["job_id", "run_date"])

    def read(self) -> DataFrame:
        """Return the alerts, each with the start time of the run that reached the threshold."""
        alerts = self.table.read().filter(f"bad_runs >= {ALERT_THRESHOLD}")
        third_start = f"first_starts[{ALERT_THRESHOLD - 1}] AS third_start"
        return alerts.selectExpr("job_id", "run_date", "owner", "bad_runs", third_start)

    def follow(
        self, runs: DataFrame, jobs: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start monitoring a stream of runs, looking up owners in the static ``jobs`` table."""
        failures = runs.filter(
            f"start_time IS NOT NULL AND {run_stats.IS_FAILED_OR_TIMED_OUT}"
        ).selectExpr("job_id", "date(start_time) AS run_date", "start_time")
        return start_merge_stream(
            self.table,
            failures,
            lambda batch, batch_id: self.add(batch, batch_id, jobs),
            every,
        )

    def add(self, failures: DataFrame, batch_id: int, jobs: DataFrame) -> None:
        """Merge a batch into the totals unless already applied. The caller must hold the lease."""
        key = self.table.key
        counts = failures.groupBy(key).agg(F.expr("count(*) AS new_runs"))
        earliest_starts = (
            top_n_per_group(failures, key, ["start_time"], ALERT_THRESHOLD)
            .groupBy(key)
            .agg(collect_list_ordered("start_time").alias("new_starts"))
        )
        all_starts = "sort_array(new_starts || coalesce(first_starts, array()))"
        updates = (
            counts.join(earliest_starts, key)
            .join(self.table.matching(counts), key, "left")
            .filter(f"batch_id IS NULL OR batch_id < {batch_id}")
            .selectExpr(
                *key,
                "new_runs + coalesce(bad_runs, 0) AS bad_runs",
                f"slice({all_starts}, 1, {ALERT_THRESHOLD}) AS first_starts",
                f"{batch_id}L AS batch_id",
            )
        )
        self.table.upsert(
            updates.join(jobs.select("job_id", "owner"), "job_id", "left")
        )
