"""Persistent vector index with full builds and incremental updates."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlore.errors import MissingInputError
from runlore.frames import stage_with_count
from runlore.operators.cells import CellIndex, Cells
from runlore.operators.chunking import compute_change_feed
from runlore.operators.clustering import nearest_cell
from runlore.operators.embedding import WORD_COUNTS, Embedder, with_embedding
from runlore.operators.ranking import first_per_group
from runlore.sources.keyed_table import KeyedTable
from runlore.sources.tables import require_unique_key

log = logging.getLogger(__name__)

CHUNK_VALUE_COLUMNS = ["job_id", "job_name", "chunk_index", "content", "source_file"]
# Change types to apply, from lowest to highest precedence within a commit.
CHANGE_PRECEDENCE = ("delete", "insert", "update_postimage")

_REVISION_COLUMNS = ["commit_version", "precedence"]
_NULL_REVISION_EXPRS = [f"bigint(NULL) AS {name}" for name in _REVISION_COLUMNS]
_INDEX_DDL = (
    "chunk_id string, job_id bigint, job_name string, chunk_index int, content string, "
    "source_file string, embedding array<float>, commit_version bigint, precedence bigint, "
    "changed boolean, cell int"
)


class VectorIndex:
    """An inverted file (IVF) index of chunks and their embeddings, keyed by ``chunk_id``.

    A build clusters the vectors into ``cells`` cells (by default, the square root of the vector
    count) and stores each entry with its cell. Updates are atomic and only embed, assign and write
    the changed entries; concurrent searches keep reading the last committed snapshot. An entry is
    marked ``changed`` if it was written after the build, and has a ``commit_version`` if it came
    from a change feed. Rebuild to get more cells once the table has grown severalfold.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        embedder: Embedder = WORD_COUNTS,
        cells: int | None = None,
    ):
        self.table = KeyedTable(spark, path, _INDEX_DDL, ["chunk_id"], order=("cell",))
        self.embedder = embedder
        self.cells = cells

    def read(self) -> DataFrame:
        """Return the entries in the last committed snapshot."""
        return self.table.read().drop("precedence")

    def open(self) -> CellIndex:
        """Load the last committed snapshot and its centroids for reuse across searches."""
        if (state := self.table.state()) is None:
            raise MissingInputError(f"The index at {self.table.path} is not ready.")
        cells = Cells.load(self.table.spark, self._cells_path(state.label))
        return CellIndex(self.table.read(state).drop("precedence"), cells)

    def searchable(self) -> CellIndex:
        """Like ``open``, but raise ``MissingInputError`` if the index is empty."""
        index = self.open()
        if index.entries.isEmpty():
            raise MissingInputError(
                f"The index at {self.table.path} is empty and so not ready."
            )
        return index

    def build(self, chunks: DataFrame) -> None:
        """Embed all chunks and overwrite the index with them."""
        with self.table.lease():
            self._build(chunks)

    def build_if_absent(self, chunks: DataFrame) -> None:
        """Build the index unless an earlier build has finished."""
        with self.table.lease():
            if not self.table.exists():
                self._build(chunks)

    def sync_from_feed(self, change_feed: DataFrame) -> int:
        """Merge the chunk table's change feed and return the number of entries changed."""
        with self.table.lease():
            return self.apply_feed(change_feed)

    def apply_feed(self, change_feed: DataFrame) -> int:
        """Like ``sync_from_feed``, but the caller must already hold the lease."""
        precedence = (
            f"array_position(array{CHANGE_PRECEDENCE}, change_type) AS precedence"
        )
        changes = change_feed.filter(f"change_type IN {CHANGE_PRECEDENCE}").selectExpr(
            "*", precedence
        )
        latest_changes = first_per_group(
            changes, ["chunk_id"], list(map(F.desc, _REVISION_COLUMNS))
        )
        return self._store_changes(self.table.newer(latest_changes, *_REVISION_COLUMNS))

    def sync_with(
        self, chunks: DataFrame, source_files: DataFrame | None = None
    ) -> int:
        """Sync the index with a chunk table: build it if missing, otherwise apply the diff.

        ``source_files`` restricts the comparison to pages that are known to have been modified.
        Returns the number of entries written or deleted.
        """
        with self.table.lease():
            if not self.table.exists():
                return self._build(chunks)
            entries = self.table.read()
            if source_files is not None:
                chunks = chunks.join(source_files, "source_file", "left_semi")
                entries = entries.join(source_files, "source_file", "left_semi")
            changes = compute_change_feed(
                entries,
                chunks.select("chunk_id", *CHUNK_VALUE_COLUMNS),
                CHUNK_VALUE_COLUMNS,
            )
            return self._store_changes(changes.selectExpr("*", *_NULL_REVISION_EXPRS))

    def _build(self, chunks: DataFrame) -> int:
        require_unique_key(chunks, "chunk_id")
        entries = chunks.selectExpr(
            "chunk_id", *CHUNK_VALUE_COLUMNS, *_NULL_REVISION_EXPRS, "false AS changed"
        )
        return self._store_all(entries)

    def _store_all(self, entries: DataFrame) -> int:
        # Repartition before embedding to distribute the work and avoid shuffling the vectors.
        entries = self.table.in_buckets(entries)
        embedded_df, count = stage_with_count(
            with_embedding(entries, "content", self.embedder)
        )
        cells = Cells.fit(embedded_df, count, self.embedder.dimensions, self.cells)
        cells.save(self.table.spark, self._cells_path(label := uuid.uuid4().hex))
        assigned_df = embedded_df.withColumn(
            "cell", nearest_cell(embedded_df, cells.centres)
        )
        self.table.replace(assigned_df, label, is_bucketed=True)
        log.info(
            "The index holds %d entries and is %s.",
            count,
            "ready" if count else "not ready",
        )
        return count

    def _store_changes(self, changes: DataFrame) -> int:
        value_exprs = [
            f"if(deleted, NULL, {name}) AS {name}" for name in CHUNK_VALUE_COLUMNS
        ]
        entries = changes.selectExpr(
            "*", "change_type = 'delete' AS deleted"
        ).selectExpr(
            "chunk_id", *value_exprs, *_REVISION_COLUMNS, "true AS changed", "deleted"
        )
        if (state := self.table.state()) is None:
            return self._store_all(entries)
        centroids = Cells.load(self.table.spark, self._cells_path(state.label)).centres
        embedded_df = with_embedding(entries, "content", self.embedder)
        count = self.table.upsert(
            embedded_df.withColumn("cell", nearest_cell(embedded_df, centroids))
        )
        log.info("Changed %d entries of the index.", count)
        return count

    def _cells_path(self, label: str) -> str:
        return f"{self.table.path}/cells/{label}"
