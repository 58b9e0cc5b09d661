"""Storage locations for a deployment's tables, documents and indexes."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from runlore import schemas
from runlore.operators.chunking import DEFAULT_CHUNKING, Chunking
from runlore.operators.embedding import WORD_COUNTS, Embedder
from runlore.plans.vector_index import VectorIndex
from runlore.session import new_temp_path
from runlore.sources.catalog import CatalogTable, ensure_schema
from runlore.sources.storage import Folder
from runlore.sources.tracked_table import TrackedTable

# Table property that marks a chunk table as having a change feed. Writes are rejected without it.
CHANGE_TRACKING = {"runlore.changeTracking": "true"}


@dataclass(frozen=True)
class Workspace:
    """Configuration for a deployment. All data is stored under ``root`` unless overridden."""

    spark: SparkSession
    root: str
    schema: str = "runlore"
    jobs_table: str = "jobs"
    runs_table: str = "job_runs"
    chunk_table: str = "kb_chunks"
    document_folder: str | None = None
    chunking: Chunking = DEFAULT_CHUNKING
    embedder: Embedder = WORD_COUNTS

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty workspace with a unique schema name in the cluster's shared folder."""
        root = new_temp_path(spark)
        return cls(spark, root, schema=root.rpartition("/")[2])

    def path(self, name: str) -> str:
        """Resolve ``name`` relative to the workspace root."""
        return f"{self.root.rstrip('/')}/{name}"

    def ensure_schema(self) -> None:
        """Create the workspace's catalog schema if it does not exist."""
        ensure_schema(self.spark, self.schema, self.path("tables"))

    def attach(self) -> None:
        """Register tables written by an earlier session, for non-persistent catalogs."""
        for table in (self.jobs, self.runs, self.quarantine, self.chunks):
            if Folder(self.spark, table.location).exists():
                self.ensure_schema()
                table.ensure()

    def seen_from(self, spark: SparkSession) -> Self:
        """Return a copy of this workspace bound to another Spark session."""
        return replace(self, spark=spark)

    @property
    def documents(self) -> str:
        """The path to the folder of Markdown pages."""
        return self.document_folder or self.path("documents")

    @property
    def jobs(self) -> CatalogTable:
        """The table of job definitions."""
        return self._table(self.jobs_table, schemas.JOBS, "One row per job definition")

    @property
    def runs(self) -> CatalogTable:
        """The table of job runs."""
        return self._table(
            self.runs_table, schemas.JOB_RUNS, "One row per run of a job"
        )

    @property
    def quarantine(self) -> CatalogTable:
        """The table of rejected run records."""
        comment = "Run records that broke a rule, with the reasons"
        return self._table(f"{self.runs_table}_quarantine", schemas.QUARANTINE, comment)

    @property
    def chunks(self) -> TrackedTable:
        """The table of page chunks, with its change feed."""
        comment = "Chunks of the document folder, from which the vector index is built"
        table = self._table(
            self.chunk_table, schemas.CHUNKS, comment, **CHANGE_TRACKING
        )
        return TrackedTable(**vars(table))

    @property
    def index(self) -> VectorIndex:
        """The vector index. Each embedder has its own index, so embedding spaces are never mixed."""
        return VectorIndex(
            self.spark, self.path(f"index/{self.embedder.name}"), self.embedder
        )

    def _table(
        self, name: str, schema: StructType, comment: str, **properties: str
    ) -> CatalogTable:
        qualified_name = f"{self.schema}.{name}"
        location = self.path(f"tables/{name}")
        return CatalogTable(
            self.spark, qualified_name, location, schema, comment, properties
        )
