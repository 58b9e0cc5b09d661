"""Distributed reads and writes of named text files in a directory.

Spark's file sink cannot set file names, and its file sources skip empty files and fail on names
containing a colon. Tasks therefore open files directly through Arrow file systems (a mounted
directory, HDFS, S3, GCS or Azure). A flat directory can only be listed sequentially, so file
names are streamed into a table, with at most one page held in memory at a time.
"""

import logging
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import Self

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from runlore.batches import SLICE_BYTES, slice_batches, configure_arrow_batch_size
from runlore.errors import DocumentWriteError, MissingInputError
from runlore.frames import create_local_dataframe, ensure_parallelism, stage
from runlore.schemas import schema_to_ddl
from runlore.session import new_temp_path
from runlore.sources.storage import Folder, resolve_file_system, whole_file

log = logging.getLogger(__name__)

MAX_NAME_BYTES = 255
FILES_PER_TASK = 5_000
BYTES_PER_BATCH = SLICE_BYTES
NAMES_PER_PAGE = 100_000
_NAME = "file_name string"


@dataclass(frozen=True)
class Export:
    """The result of a document export. ``manifest`` has each row's ``error``, null on success.

    If any writes failed, the Parquet table at ``failure_table`` lists their file names and errors.
    """

    manifest: DataFrame
    failure_table: str
    written: int
    failed: int

    def failures(self) -> DataFrame:
        """Return the ``file_name`` and ``error`` of each failed write."""
        return self.manifest.filter("error IS NOT NULL").select("file_name", "error")

    def failure_report(self) -> str:
        """Return a message with the failure count and the path of the failure table."""
        return f"{self.failed} file(s) could not be written; {self.failure_table} lists them all."

    def raise_on_failure(self) -> None:
        """Raise ``DocumentWriteError`` if any file could not be written."""
        if self.failed:
            raise DocumentWriteError(self.failure_report())


def write_documents(
    documents: DataFrame, folder: str, keep_content: bool = False
) -> Export:
    """Write each row's ``content`` to ``file_name`` as UTF-8; null produces an empty file.

    Only files with matching names are overwritten. Every row is attempted, and failures are
    saved to a table. Each file is written atomically, so tasks are safe to retry.
    """
    uri = Folder(documents.sparkSession, folder).uri
    passthrough_schema = (
        documents if keep_content else documents.drop("content")
    ).schema

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = resolve_file_system(uri)
        for batch in slice_batches(batches):
            files = zip(batch["file_name"].to_pylist(), batch["content"].to_pylist())
            errors = [
                _try_write(file_system, path, name, text or "") for name, text in files
            ]
            yield batch.select(passthrough_schema.names).append_column(
                "error", pa.array(errors, pa.string())
            )

    Folder(documents.sparkSession, folder).create()
    configure_arrow_batch_size(documents.sparkSession)
    observation = Observation()
    attempts = ensure_parallelism(documents).mapInArrow(
        write_partition, f"{schema_to_ddl(passthrough_schema)}, error string"
    )
    metrics = [
        F.expr("count_if(error IS NULL) AS written"),
        F.expr("count(error) AS failed"),
    ]
    manifest = stage(attempts.observe(observation, *metrics))
    result = Export(manifest, new_temp_path(documents.sparkSession), **observation.get)
    log.info("Wrote %d files to %s.", result.written, folder)
    if result.failed:
        result.failures().write.parquet(result.failure_table)
        log.warning("%s", result.failure_report())
    return result


@dataclass(frozen=True)
class FileListing:
    """A distributed snapshot of the file names in a directory."""

    uri: str
    names: DataFrame
    count: int

    @classmethod
    def of(cls, uri: str, file_names: DataFrame) -> Self:
        """Create a listing from materialized file names, repartitioned for parallel reads."""
        file_count = file_names.count()
        parallelism = file_names.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, math.ceil(file_count / FILES_PER_TASK))
        return cls(uri, file_names.repartition(num_partitions, "file_name"), file_count)

    def sizes(self) -> DataFrame:
        """Return the ``file_name`` and ``size_bytes`` of each file without opening it."""
        uri = self.uri

        def add_file_sizes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, path = resolve_file_system(uri)
            for batch in batches:
                paths = [f"{path}/{name}" for name in batch["file_name"].to_pylist()]
                sizes = [info.size for info in file_system.get_file_info(paths)]
                yield batch.append_column("size_bytes", pa.array(sizes, pa.int64()))

        return self.names.mapInArrow(
            add_file_sizes, "file_name string, size_bytes bigint"
        )

    def read(self) -> DataFrame:
        """Return the ``file_name``, ``size_bytes`` and full ``content`` of each file."""
        uri = self.uri

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, path = resolve_file_system(uri)
            for batch in batches:
                yield from _read_files(
                    file_system, path, batch["file_name"].to_pylist()
                )

        return self.names.mapInArrow(
            read_partition, "file_name string, size_bytes bigint, content string"
        )


def list_documents(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> FileListing:
    """List files in ``folder`` non-recursively, filtering ``file_name`` with ``where``."""
    directory = Folder(spark, folder)
    if not directory.exists():
        raise MissingInputError(f"The folder {folder} does not exist.")
    uri = directory.uri
    listing_path = new_temp_path(spark)

    def list_local_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with os.scandir(resolve_file_system(uri)[1].encode()) as entries:
            names = (entry.name.decode() for entry in entries if entry.is_file())
            for page in batched(names, NAMES_PER_PAGE):
                yield pa.record_batch({"file_name": page})

    if uri.startswith("file:"):
        spark.range(1, numPartitions=1).mapInArrow(
            list_local_files, _NAME
        ).write.parquet(listing_path)
    else:
        # Use Hadoop to paginate remote listings; Arrow would fetch the entire listing at once.
        Folder(spark, listing_path).create()
        for page in batched(directory.file_names(), NAMES_PER_PAGE):
            create_local_dataframe(spark, list(zip(page)), _NAME).write.parquet(
                listing_path, mode="append"
            )
    file_names = spark.read.schema(_NAME).parquet(listing_path).filter(where)
    return FileListing.of(uri, file_names)


def _read_files(
    file_system: fs.FileSystem, path: str, file_names: list[str]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for name in file_names:
        with file_system.open_input_stream(
            f"{path}/{name}", compression=None
        ) as stream:
            data = stream.read()
        text = data.decode(errors="replace")
        records.append({"file_name": name, "size_bytes": len(data), "content": text})
        buffered_bytes += len(data)
        if buffered_bytes >= BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(records)
            records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _try_write(
    file_system: fs.FileSystem, path: str, name: str | None, text: str
) -> str | None:
    """Write one file and return an error message on failure, or ``None`` on success."""
    if not name or name in (".", "..") or "/" in name or "\0" in name:
        return "not a legal file name"
    if len(name.encode()) > MAX_NAME_BYTES:
        return f"the name is longer than {MAX_NAME_BYTES} bytes"
    try:
        with whole_file(file_system, path, name) as stream:
            stream.write(text.encode())
    except OSError as error:
        return str(error)
    return None
