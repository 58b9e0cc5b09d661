"""Merge-on-read upserts using two bucketed Parquet tables: a base and its subsequent changes.

Both are bucketed identically by key, so reads and merges shuffle only the incoming rows. Each write
creates a new directory and then commits it, so a failed write leaves the last snapshot readable.
"""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlore.frames import (
    MIN_TASK_BYTES,
    SPLIT_BYTES,
    RowCounter,
    estimate_size_bytes,
    create_local_dataframe,
    stage_with_count,
)
from runlore.functions.columns import sql_string_literal
from runlore.session import is_local_mode
from runlore.sources.storage import Folder
from runlore.sources.tables import require_row_count
from runlore.sources.versions import VersionLog


class TableSnapshot(NamedTuple):
    """The directories of one version; ``changes`` may be empty, and ``label`` is caller-defined."""

    base: str
    changes: str
    buckets: str
    label: str


@dataclass(frozen=True)
class KeyedTable:
    """A table that supports upserts and deletes by key; a key may have multiple rows.

    ``columns`` is a DDL column list. Rows with ``deleted`` set to true are tombstones: they delete
    their key but are retained so that late-arriving stale changes can be detected. Files are
    sorted by ``order`` to enable data skipping when filtering on those columns.
    """

    spark: SparkSession
    path: str
    columns: str
    key: list[str]
    order: tuple[str, ...] = ()

    @property
    def versions(self) -> VersionLog:
        """The log of committed snapshots."""
        return VersionLog(self.spark, self.path)

    def lease(self, wait: bool = False) -> AbstractContextManager[None]:
        """Return the write lease, which must be held for the entire read-modify-write cycle."""
        return self.versions.lease(wait)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.versions.latest() > 0

    def state(self) -> TableSnapshot | None:
        """Return the latest snapshot, or ``None`` if nothing has been committed."""
        version = self.versions.latest()
        return TableSnapshot(*self.versions.note(version)) if version else None

    def read(self, snapshot: TableSnapshot | None = None) -> DataFrame:
        """Read a snapshot, by default the latest; the result is isolated from later writes."""
        return (
            self._stored(snapshot or self.state()).filter("NOT deleted").drop("deleted")
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the stored rows, including tombstones, whose key appears in ``df``."""
        return self._stored(self.state()).join(
            df.select(self.key), self.key, "left_semi"
        )

    def newer(self, changes: DataFrame, *revision_columns: str) -> DataFrame:
        """Return changes with a new key or a higher revision than the stored one; nulls sort first.

        Adds ``is_stored``, which is true if the key exists in the table and is not deleted.
        """
        if not self.exists():
            return changes.selectExpr("*", "false AS is_stored")
        incoming_revision = f"struct({', '.join(revision_columns)})"
        # All rows for a key are written together, so they have the same revision values.
        stored_revision = f"struct({', '.join(f'max({name}) AS {name}' for name in revision_columns)})"
        existing = (
            self.matching(changes)
            .groupBy(self.key)
            .agg(
                F.expr(f"{stored_revision} AS stored_revision"),
                F.expr("any(NOT deleted) AS is_stored"),
            )
        )
        return (
            changes.join(existing, self.key, "left")
            .filter(f"stored_revision IS NULL OR {incoming_revision} > stored_revision")
            .drop("stored_revision")
            .fillna({"is_stored": False})
        )

    def in_buckets(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by key to match a new base's buckets, coalescing small inputs."""
        parallelism = self.spark.sparkContext.defaultParallelism
        size_bytes = estimate_size_bytes(df)
        bucketed = df.repartition(self._new_buckets(), *self.key)
        if size_bytes >= parallelism * SPLIT_BYTES:
            return bucketed
        return bucketed.coalesce(min(parallelism, 1 + size_bytes // MIN_TASK_BYTES))

    def replace(self, df: DataFrame, label: str = "", is_bucketed: bool = False) -> int:
        """Overwrite the table with ``df``, one bucket per shuffle partition; return the row count.

        Set ``is_bucketed`` to skip the shuffle if ``df`` is still partitioned by ``in_buckets``.
        With any other partitioning the result is still correct, but has many small files.
        """
        version = self.versions.latest()
        num_buckets = self._new_buckets()
        if not is_bucketed:
            df = df.repartition(num_buckets, *self.key)
        base_dir, row_count = self._write(_ensure_deleted_column(df), num_buckets)
        self.versions.publish(
            version + 1, *TableSnapshot(base_dir, "", str(num_buckets), label)
        )
        return row_count

    def upsert(self, df: DataFrame) -> int:
        """Insert or replace the rows for each key in ``df`` and return the input row count."""
        if not (version := self.versions.latest()):
            return self.replace(df)
        snapshot = TableSnapshot(*self.versions.note(version))
        df, row_count = stage_with_count(_ensure_deleted_column(df))
        if not row_count:
            return 0
        num_buckets = int(snapshot.buckets)
        should_compact = False
        df = df.repartition(num_buckets, *self.key)
        if snapshot.changes:
            base = self._scan(snapshot.base, num_buckets)
            changes = self._scan(snapshot.changes, num_buckets)
            # Compact once the cumulative cost of rewriting changes reaches that of a new base.
            rewritten_bytes = estimate_size_bytes(changes) ** 2 / (
                2 * estimate_size_bytes(df)
            )
            should_compact = rewritten_bytes >= estimate_size_bytes(base)
            df = self._overlay(
                self._overlay(base, changes) if should_compact else changes, df
            )
        dir_name, _ = self._write(df, num_buckets)
        updated_dirs = (
            {"base": dir_name, "changes": ""}
            if should_compact
            else {"changes": dir_name}
        )
        self.versions.publish(version + 1, *snapshot._replace(**updated_dirs))
        return row_count

    def _new_buckets(self) -> int:
        if is_local_mode(self.spark):
            return self.spark.sparkContext.defaultParallelism
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _stored(self, snapshot: TableSnapshot | None) -> DataFrame:
        if snapshot is None:
            return create_local_dataframe(
                self.spark, [], f"{self.columns}, deleted boolean"
            )
        base = self._scan(snapshot.base, num_buckets := int(snapshot.buckets))
        return (
            self._overlay(base, self._scan(snapshot.changes, num_buckets))
            if snapshot.changes
            else base
        )

    def _overlay(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        unchanged = existing.join(updates.select(self.key), self.key, "left_anti")
        return unchanged.select(existing.columns).unionByName(updates)

    def _scan(self, dir_name: str, num_buckets: int) -> DataFrame:
        with self._passing_name() as table_name:
            location = sql_string_literal(self._location(dir_name))
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.columns}, deleted boolean) USING parquet "
                f"CLUSTERED BY ({', '.join(self.key)}) INTO {num_buckets} BUCKETS LOCATION {location}"
            )
            return self.spark.table(table_name)

    def _write(self, df: DataFrame, num_buckets: int) -> tuple[str, int]:
        """Write rows partitioned by key; return the directory name and verified row count."""
        counter = RowCounter(df)
        dir_name = uuid.uuid4().hex
        writer = counter.rows.write.bucketBy(num_buckets, *self.key).sortBy(
            *self.order or self.key
        )
        with self._passing_name() as table_name:
            writer.saveAsTable(table_name, "parquet", path=self._location(dir_name))
        written_df = self.spark.read.schema(self.columns).parquet(
            self._location(dir_name)
        )
        require_row_count(written_df, counter.count, self.path)
        return dir_name, counter.count

    def _location(self, dir_name: str) -> str:
        return Folder(self.spark, f"{self.path}/data/{dir_name}").location

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        """Yield a temporary name for an external table and drop the table on exit.

        The table is needed because Spark reads bucketing metadata only from the catalog.
        """
        table_name = f"runlore_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _ensure_deleted_column(df: DataFrame) -> DataFrame:
    return df if "deleted" in df.columns else df.selectExpr("*", "false AS deleted")
