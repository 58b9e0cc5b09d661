"""A catalog table of chunks that records every write in a versioned change data feed."""

import logging
import time
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from runlore.frames import RowCounter, create_local_dataframe, stage_with_count
from runlore.operators.chunking import apply_row_changes, compute_row_changes
from runlore.schemas import schema_to_ddl
from runlore.sources.catalog import CatalogTable
from runlore.sources.tables import conform_to_schema, require_row_count
from runlore.sources.versions import VersionLog

log = logging.getLogger(__name__)


class Commit(NamedTuple):
    """A commit's snapshot directory (``rows``), change directory (``changes``) and timestamp."""

    rows: str
    changes: str
    microseconds: str


class TrackedTable(CatalogTable):
    """A table that commits each snapshot and its changes atomically, then updates the catalog.

    After an interruption, either both are committed or neither is, so a retry never records a
    change twice. A chunk that differs only in ``created_at`` keeps its existing row.
    """

    @property
    def versions(self) -> VersionLog:
        """The commit log, with versions starting at 1."""
        return VersionLog(self.spark, f"{self.location}_commits")

    def ensure(self) -> None:
        """Create and validate the table, then point it at the latest commit."""
        super().ensure()
        if version := self.versions.latest():
            self.move_to(self._path(self._commit(version).rows))

    def overwrite(self, df: DataFrame) -> int:
        """Commit ``df`` as the next version and return its row count.

        ``chunk_id`` must be unique.
        """
        with self.versions.lease():
            version = self.versions.latest()
            self.ensure()
            old_df, new_df = self.read(), conform_to_schema(df, self.schema)
            if old_df.isEmpty():
                # An initial load is all inserts, so one copy serves as both snapshot and changes.
                counter = RowCounter(new_df)
                snapshot_dir = changes_dir = self._store(counter.rows)
                count = counter.count
            else:
                new_df, count = stage_with_count(new_df)
                value_cols = [
                    c for c in new_df.columns if c not in ("chunk_id", "created_at")
                ]
                changes_dir = self._store(
                    compute_row_changes(old_df, new_df, value_cols)
                )
                snapshot_dir = self._store(
                    apply_row_changes(old_df, self._load(changes_dir))
                )
            require_row_count(self._load(snapshot_dir), count, self.name)
            previous_commit_time = (
                int(self._commit(version).microseconds) if version else 0
            )
            commit_time = max(previous_commit_time, time.time_ns() // 1000)
            self.versions.publish(version + 1, snapshot_dir, changes_dir, commit_time)
            self.move_to(self._path(snapshot_dir))
        log.info("Stored %d rows as version %d of %s.", count, version + 1, self.name)
        return count

    def feed(self, since: int = 1) -> DataFrame:
        """Return the row changes from version ``since`` onward, without reading earlier commits."""

        def read_changes(number: int) -> DataFrame:
            commit = self._commit(number)
            return self._load(commit.changes).selectExpr(
                "*", f"{number}L", f"timestamp_micros({commit.microseconds})"
            )

        cdc_ddl = "change_type string, commit_version bigint, commit_time timestamp"
        empty_df = create_local_dataframe(
            self.spark, [], f"{schema_to_ddl(self.schema)}, {cdc_ddl}"
        )
        versions = range(max(since, 1), self.versions.latest() + 1)
        return reduce(DataFrame.union, map(read_changes, versions), empty_df)

    def _commit(self, number: int) -> Commit:
        return Commit(*self.versions.note(number))

    def _path(self, folder: str) -> str:
        return f"{self.versions.path}/data/{folder}"

    def _store(self, df: DataFrame) -> str:
        df.write.parquet(self._path(folder := uuid.uuid4().hex))
        return folder

    def _load(self, folder: str) -> DataFrame:
        reader = self.spark.read.schema(
            f"{schema_to_ddl(self.schema)}, change_type string"
        )
        return reader.parquet(self._path(folder)).fillna({"change_type": "insert"})
