"""Queries for embedding chunks and for building, syncing and auditing the vector index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlore import schemas
from runlore.frames import ensure_parallelism
from runlore.functions.vectors import is_valid_vector
from runlore.operators import audits
from runlore.operators.cells import CellIndex, Cells
from runlore.operators.chunking import compute_change_feed
from runlore.operators.clustering import fit_kmeans
from runlore.operators.embedding import Embedder, with_deduplicated_embedding
from runlore.operators.latent_space import LatentSpace
from runlore.operators.word_pieces import build_word_piece_embedder
from runlore.plans.knowledge_base import PageChunks
from runlore.plans.workspace import Workspace
from runlore.queries import STORED_DIMENSIONS
from runlore.session import new_temp_path
from runlore.sources.tables import read_table, read_tables


def build_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each chunk as hashed term frequencies, write the index, and read it back."""
    index = Workspace.scratch(spark).index
    index.build(read_table(spark, data_dir, "kb_chunks"))
    return index.read().select(schemas.INDEX.names)


def sync_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the chunk table's change feed into its index, embedding only the changed chunks."""
    chunks, change_feed = read_tables(spark, data_dir, "kb_chunks", "chunk_feed")
    index = Workspace.scratch(spark).index
    index.build_if_absent(chunks)
    index.sync_from_feed(change_feed)
    return index.read().select(*schemas.INDEX.names, "commit_version")


def reindex_edited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the files, apply their edits, and flag the entries that were re-embedded."""
    files, edits = read_tables(spark, data_dir, "kb_files", "kb_file_edits")
    workspace = Workspace.scratch(spark)
    chunk_table = PageChunks(spark, workspace.path("page_chunks"))
    index = workspace.index
    chunk_table.start_from(files)
    index.build_if_absent(chunk_table.read())
    chunk_table.merge(edits, index)
    return index.read().select(
        "source_file", "chunk_index", "content", "embedding", "changed"
    )


def index_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the stored index is ready and whether it is in sync with the chunk table."""
    chunks, index = read_tables(spark, data_dir, "kb_chunks", "kb_index")
    return audits.index_status(chunks, index, STORED_DIMENSIONS)


def index_repair_feed(
    spark: SparkSession, data_dir: str, commit_version: int = 1
) -> DataFrame:
    """Build a single-commit change feed that would bring the stored index up to date."""
    chunks, index = read_tables(spark, data_dir, "kb_chunks", "kb_index")
    changes = compute_change_feed(
        index, chunks, ["job_id", "job_name", "chunk_index", "content"]
    )
    return changes.selectExpr("*", f"{commit_version}L AS commit_version")


def cluster_vector_index(
    spark: SparkSession, data_dir: str, num_cells: int = 32
) -> DataFrame:
    """Partition the index into k-means cells and save it, so searches can scan only a few cells."""
    index = read_table(spark, data_dir, "kb_index")
    entries, centroids = fit_kmeans(index, STORED_DIMENSIONS, num_cells)
    saved_index = CellIndex(entries, Cells(centroids)).save(new_temp_path(spark))
    return saved_index.entries.select("chunk_id", "cell", "distance")


def learn_chunk_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an embedding model on the chunks, save it, and embed each chunk that contains words."""
    chunks = read_table(spark, data_dir, "kb_chunks").filter(
        r"content RLIKE r'[\p{L}\p{N}]'"
    )
    model = LatentSpace.learn(chunks.select("content"))
    model.save(spark, new_temp_path(spark))
    return ensure_parallelism(chunks).select(
        "chunk_id", model.embedder()("content").alias("embedding")
    )


def embed_with_supplied_model(
    spark: SparkSession, data_dir: str, embedder: Embedder | None = None
) -> DataFrame:
    """Embed all chunks and logged queries with a caller-supplied text model.

    Uses ``embedder`` if given; otherwise builds a word-piece embedder from the ``text_model``
    table, which must exist. Rows are keyed by ``kind`` and ``text_id``. Texts without words get a
    null embedding.
    """
    chunks, searches = read_tables(spark, data_dir, "kb_chunks", "search_requests")
    embedder = embedder or build_word_piece_embedder(
        read_table(spark, data_dir, "text_model")
    )
    texts = chunks.selectExpr(
        "'chunk' AS kind", "chunk_id AS text_id", "content AS text"
    ).union(searches.selectExpr("'query'", "string(search_id)", "query_text"))
    embedding_or_null = F.when(
        is_valid_vector("embedding", embedder.dimensions), F.col("embedding")
    )
    embedded_texts = with_deduplicated_embedding(texts, "text_id", "text", embedder)
    return embedded_texts.select(
        "kind", "text_id", embedding_or_null.alias("embedding")
    )
