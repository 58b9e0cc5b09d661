"""Knowledge base pipeline: generate reports from the job tables, then chunk and index them."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from runlore import schemas
from runlore.errors import MissingInputError
from runlore.frames import materialize, stage
from runlore.functions.display import preview
from runlore.functions.file_names import is_page
from runlore.operators.chunking import (
    DEFAULT_CHUNKING,
    Chunking,
    get_latest_edits,
    page_chunks,
)
from runlore.operators.joins import disable_broadcast
from runlore.operators.reports import job_reports
from runlore.operators.retrieval import search_by_text
from runlore.plans.vector_index import VectorIndex
from runlore.plans.workspace import Workspace
from runlore.sources.documents import (
    Export,
    FileListing,
    list_documents,
    write_documents,
)
from runlore.sources.keyed_table import KeyedTable
from runlore.sources.storage import Folder

log = logging.getLogger(__name__)

PROBE_TOP_K = 3


def set_up_workspace(workspace: Workspace) -> None:
    """Create the schema, document folder and chunk table if missing, and verify them."""
    workspace.ensure_schema()
    Folder(workspace.spark, workspace.documents).create()
    workspace.chunks.ensure()


def publish_reports(
    workspace: Workspace,
    jobs: DataFrame,
    runs: DataFrame,
    as_of: datetime,
    keep_content: bool = False,
) -> Export:
    """Write each job's report to the document folder. The result lists any failed writes."""
    reports = job_reports(
        jobs, runs, as_of, (workspace.jobs_table, workspace.runs_table)
    )
    return write_documents(reports, workspace.documents, keep_content)


def save_file_listing(workspace: Workspace) -> DataFrame:
    """Save and return ``file_name`` and ``size_bytes`` for every file in the document folder."""
    listing = list_documents(workspace.spark, workspace.documents)
    observation = Observation()
    sizes = listing.sizes().observe(
        observation, F.expr("coalesce(sum(size_bytes), 0) AS size")
    )
    sizes.write.parquet(
        path := workspace.path(f"listings/{datetime.now(UTC):%Y%m%dT%H%M%S%f}")
    )
    log.info(
        "%s lists all %d files, %d bytes.", path, listing.count, observation.get["size"]
    )
    return workspace.spark.read.schema(sizes.schema).parquet(path)


def build_chunk_table(workspace: Workspace) -> DataFrame:
    """Chunk the pages in the document folder, overwrite the chunk table and return it."""
    table = workspace.chunks
    if not table.exists():
        raise MissingInputError(f"The chunk table {table.name} has not been set up.")
    pages = list_documents(
        workspace.spark, workspace.documents, where=is_page("file_name")
    )
    if not pages.count:
        raise MissingInputError(f"There is no .md file in {workspace.documents}.")
    count = table.overwrite(
        page_chunks(pages.read(), datetime.now(UTC), workspace.chunking)
    )
    log.info(
        "Cut %d files into %d chunks, %.1f per file.",
        pages.count,
        count,
        count / pages.count,
    )
    return table.read()


def index_folder(workspace: Workspace) -> None:
    """Rebuild the chunk table from the document folder, then create or update the index."""
    set_up_workspace(workspace)
    workspace.index.sync_with(build_chunk_table(workspace))


def probe_index(
    workspace: Workspace, probes: DataFrame, k: int = PROBE_TOP_K
) -> DataFrame:
    """Smoke-test the index by returning the top ``k`` chunks, with previews, per probe query."""
    chunk_key = ("source_file", "chunk_index")
    entries = workspace.index.searchable().entries.select(
        *chunk_key, "content", "embedding"
    )
    queries = probes.withColumn("num_results", F.lit(k))
    hits = search_by_text(entries, queries, "probe_id", workspace.embedder, chunk_key)
    return hits.select(
        "probe_id", "rank", *chunk_key, "score", preview("content").alias("preview")
    )


def refresh(
    workspace: Workspace, jobs: DataFrame, runs: DataFrame, as_of: datetime
) -> Export:
    """Run the full pipeline (reports, chunks, index) and return the report export result.

    Every stage is idempotent, so an interrupted run can be retried. The index is updated last and
    atomically, so the previous version stays searchable until then.
    """
    set_up_workspace(workspace)
    export_result = publish_reports(workspace, jobs, runs, as_of)
    workspace.index.sync_with(build_chunk_table(workspace))
    return export_result


def audit_refresh(workspace: Workspace) -> DataFrame:
    """Audit a refresh end to end, returning one row per indexed report.

    Each row has the run total parsed from the indexed text, the file length, the number of indexed
    chunks and the number that differ between the index and the chunk table. A job description may
    quote an old report, but the generated statistics come after it, so the last total is used.
    """
    page_key = ["job_id", "source_file"]
    chunks = workspace.chunks.read().selectExpr(
        *page_key, "chunk_index", "sha2(content, 256) wanted"
    )
    totals_expr = (
        r"regexp_extract_all(content, r'-\|\n\| Total Runs {7}\| ([0-9]+) \|')"
    )
    entries = workspace.index.read().selectExpr(
        *page_key,
        "chunk_index",
        "sha2(content, 256) AS held",
        f"try_cast(try_element_at({totals_expr}, -1) AS bigint) AS total",
    )
    report_stats = (
        entries.join(chunks, [*page_key, "chunk_index"], "full")
        .groupBy(page_key)
        .agg(
            F.expr("max_by(total, nvl2(total, chunk_index, NULL)) AS total_runs"),
            F.expr("count(held) AS indexed_chunks"),
            F.expr("count_if(NOT held <=> wanted) AS stale_chunks"),
        )
        .filter("indexed_chunks > 0")
    )
    file_names = stage(
        workspace.chunks.read().selectExpr("source_file AS file_name").distinct()
    )
    files = FileListing.of(
        Folder(workspace.spark, workspace.documents).uri, file_names
    ).read()
    lengths = files.selectExpr(
        "file_name AS source_file", "bigint(length(content)) report_chars"
    )
    audit_df = report_stats.join(disable_broadcast(lengths), "source_file", "left")
    return audit_df.select(
        *page_key, "total_runs", "report_chars", "indexed_chunks", "stale_chunks"
    )


class PageChunks:
    """A persistent chunk table that is updated incrementally, page by page, from file edits.

    Each chunk stores its source ``edit_id``, or null for an unedited page. A deleted page leaves a
    tombstone with its ``edit_id``, so an older edit that arrives late cannot restore it.
    """

    def __init__(
        self, spark: SparkSession, path: str, chunking: Chunking = DEFAULT_CHUNKING
    ):
        ddl = f"{schemas.schema_to_ddl(schemas.CHUNKS)}, edit_id bigint"
        self.table = KeyedTable(spark, path, ddl, ["source_file"])
        self.chunking = chunking

    def read(self) -> DataFrame:
        """Return the chunks of all non-deleted pages."""
        return self.table.read()

    def start_from(self, files: DataFrame) -> None:
        """Initialize the table by chunking ``files``, unless it already exists."""
        with self.table.lease():
            if not self.table.exists():
                initial_pages = files.selectExpr(
                    "file_name", "content", "bigint(NULL) AS edit_id"
                )
                self.table.replace(
                    page_chunks(initial_pages, datetime.now(UTC), self.chunking)
                )

    def merge(self, edits: DataFrame, index: VectorIndex | None = None) -> None:
        """Replace the chunks of each page that has a newer edit, then sync its ``index`` entries.

        The index is reconciled with the table for all edited pages, whether or not this call
        changed them, so a retry recovers from a failure between the two steps.
        """
        with self.table.lease():
            self.apply(edits, index)

    def apply(self, edits: DataFrame, index: VectorIndex | None = None) -> None:
        """Like ``merge``, but the caller must already hold the lease."""
        latest_edits = get_latest_edits(edits).selectExpr(
            "file_name source_file", "content", "edit_id"
        )
        new_edits = materialize(self.table.newer(latest_edits, "edit_id"))
        pages = new_edits.selectExpr(
            "source_file AS file_name", "content", "edit_id", "false deleted"
        )
        # Write a tombstone for every edited page, which also covers pages left with no chunks.
        tombstones = new_edits.selectExpr("source_file", "edit_id", "true AS deleted")
        chunks = page_chunks(pages, datetime.now(UTC), self.chunking)
        self.table.upsert(chunks.unionByName(tombstones, allowMissingColumns=True))
        if index is not None:
            index.sync_with(
                self.read(), edits.selectExpr("file_name AS source_file").distinct()
            )
