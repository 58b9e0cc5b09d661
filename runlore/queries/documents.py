"""Queries for exporting, auditing and chunking documents."""

from pyspark.sql import DataFrame, SparkSession

from runlore.frames import ensure_parallelism
from runlore.functions.file_names import is_page
from runlore.operators import audits, chunking
from runlore.session import new_temp_path
from runlore.sources.documents import list_documents, write_documents
from runlore.sources.tables import read_table, read_tables


def write_and_list_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to files, then read back the pages with their file sizes."""
    output_dir = new_temp_path(spark)
    write_documents(
        read_table(spark, data_dir, "kb_files").select("file_name", "content"),
        output_dir,
    )
    return list_documents(spark, output_dir, where=is_page("file_name")).read()


def audit_document_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as current, missing, outdated, misnamed or not matching any job."""
    files, jobs, runs = read_tables(spark, data_dir, "kb_files", "jobs", "job_runs")
    return audits.audit_document_folder(files, jobs, runs)


def chunk_long_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split long documents into overlapping fixed-size chunks."""
    return chunking.chunk_fixed(
        ensure_parallelism(read_table(spark, data_dir, "documents")), "text"
    )


def chunk_on_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every file into overlapping chunks, breaking at newlines where possible."""
    files = read_table(spark, data_dir, "kb_files").select("file_name", "content")
    return chunking.chunk_on_newlines(ensure_parallelism(files), "content")


def chunk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages and chunks to estimate the size of an index before building it."""
    return chunking.chunk_stats(read_table(spark, data_dir, "kb_files"))


def chunk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunk inserts, updates and deletes caused by file edits and deletions."""
    return chunking.chunk_changes(
        *read_tables(spark, data_dir, "kb_files", "kb_file_edits")
    )
