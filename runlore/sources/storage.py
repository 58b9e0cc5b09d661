"""File and directory utilities for the file system Spark is configured to use."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API with Spark's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def location(self) -> str:
        """The fully qualified path, including its scheme, which is unambiguous across nodes."""
        return self._file_system.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The ``location`` as a percent-encoded URI."""
        return self._file_system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._path)

    def create(self) -> None:
        """Create the directory if it does not exist, and verify that it can be listed."""
        self._file_system.mkdirs(self._path)
        self._file_system.listStatusIterator(self._path).hasNext()

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._path)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths in the JVM to avoid several Py4J calls per entry.
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined.split("\0") if path]

    def file_names(self) -> Iterator[str]:
        """Yield file names lazily, so that directories of any size can be listed."""
        statuses = self._file_system.listStatusIterator(self._path)
        while statuses.hasNext():
            if (status := statuses.next()).isFile():
                yield status.getPath().getName()

    def modification_times(self) -> dict[str, float]:
        """Map each entry of a small directory to its mtime in epoch seconds (storage clock)."""
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._file_system.listStatus(self._path)
        }

    def touch(self, name: str) -> None:
        """Create or overwrite an empty file, updating its modification time."""
        self._file_system.create(self._new_path(self._path, name), True).close()

    def remove_at_exit(self) -> None:
        """Delete the directory on exit. Use only for directories the application created."""
        self._file_system.deleteOnExit(self._path)

    def rename(self, target: "Folder") -> None:
        """Rename the directory. A non-empty ``target`` is never overwritten."""
        self._file_system.rename(self._path, target._path)


class MarkerFile:
    """An empty file with a unique random name, updated and deleted only by its creator."""

    def __init__(self, folder: Folder, prefix: str = ""):
        self.folder = folder
        self.name = prefix + uuid.uuid4().hex

    def touch(self) -> None:
        """Create the file, or update its modification time."""
        self.folder.touch(self.name)

    def remove(self) -> None:
        """Delete the file."""
        folder = self.folder
        folder._file_system.delete(folder._new_path(folder._path, self.name), False)


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path that a task uses to access a URI."""
    parts = urlsplit(uri)
    if parts.scheme == "file":
        return fs.LocalFileSystem(), unquote(parts.path)
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def whole_file(
    file_system: fs.FileSystem, folder: str, name: str
) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that the task can be retried safely."""
    # Object stores make a file visible only on close; other file systems need an atomic rename.
    needs_rename = file_system.type_name in ("local", "hdfs")
    target = f"{folder}/{name}"
    tmp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    try:
        with file_system.open_output_stream(
            tmp_path if needs_rename else target, None
        ) as stream:
            yield stream
        if needs_rename:
            file_system.move(tmp_path, target)
    except Exception:
        if needs_rename and file_system.get_file_info(tmp_path).is_file:
            file_system.delete_file(tmp_path)
        raise
