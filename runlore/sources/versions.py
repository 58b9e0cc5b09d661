"""Atomic, single-writer commits for versioned tables."""

import os
import random
import socket
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from runlore.errors import TableBusyError
from runlore.sources.storage import Folder, MarkerFile

LEASE_SECONDS = 1800


@dataclass(frozen=True)
class VersionLog:
    """Commit log of the table at ``path``. Each version's metadata lists its data directories."""

    spark: SparkSession
    path: str

    def latest(self) -> int:
        """Return the latest committed version (starting at 1), or 0 if there is none."""
        return max(map(int, filter(str.isdigit, self._folder("").names())), default=0)

    def note(self, number: int) -> list[str]:
        """Return the commit metadata for a version."""
        (name,) = (
            name for name in self._folder(number).names() if not name.startswith("_")
        )
        return name.split(",")

    def publish(self, number: int, *metadata: object) -> None:
        """Commit a version by renaming. If two writers commit the same version, one fails."""
        name = ",".join(map(str, metadata))
        staging_dir = self._folder(f"_{uuid.uuid4().hex}")
        staging_dir.touch(name)
        staging_dir.rename(self._folder(number))
        if name not in self._folder(number).names():
            raise TableBusyError(
                f"{self.path} was changed during this write, which is void."
            )

    @contextmanager
    def lease(
        self, wait: bool = False, seconds: float = LEASE_SECONDS
    ) -> Iterator[None]:
        """Acquire the write lease. If another writer holds it, wait or raise ``TableBusyError``.

        The lease only avoids wasted work, since ``publish`` guarantees consistency. It can
        therefore expire after ``seconds``, or as soon as its owner is known to have exited.
        """
        claim = MarkerFile(
            Folder(self.spark, f"{self.path}/_writers"),
            _format_process_prefix(os.getpid()),
        )
        while True:
            # Write the marker before listing, so at least one of two racing writers sees the other.
            claim.touch()
            mtimes = claim.folder.modification_times()
            now = mtimes.pop(claim.name)
            unexpired_claims = [
                name for name, mtime in mtimes.items() if now - mtime < seconds
            ]
            if not any(map(_owner_may_be_alive, unexpired_claims)):
                break
            claim.remove()
            if not wait:
                raise TableBusyError(
                    f"Another writer has a claim in {claim.folder.location}."
                )
            time.sleep(random.random())
        try:
            yield
        finally:
            claim.remove()

    def _folder(self, name: object) -> Folder:
        return Folder(self.spark, f"{self.path}/_versions/{name}")


def _format_process_prefix(process_id: object) -> str:
    return f"{process_id},{socket.gethostname()},"


def _owner_may_be_alive(claim: str) -> bool:
    process_id = claim.partition(",")[0]
    is_local = claim.startswith(_format_process_prefix(process_id)) and os.path.isdir(
        "/proc/self"
    )
    return not is_local or os.path.isdir(f"/proc/{process_id}")
