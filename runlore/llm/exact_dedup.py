"""Exact deduplication by Grace hashing (Kitsuregawa, Tanaka and Moto-oka, 1983).

Records are partitioned by content hash, and each bucket is loaded into an open-addressing hash
table. Records that do not fit are spilled and repartitioned with a different hash until every
bucket fits. Hashes only route records; duplicates are confirmed by comparing bytes. Spills are
staged as tables in the shared folder, so they survive executor loss.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import sha256
from itertools import islice

from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from runlore.frames import stage
from runlore.llm.records import map_records
from runlore.llm.removal import TEXT_KEY, filter_kept_documents
from runlore.llm.texts import WHITESPACE, select_id_and_text

BUCKET_BYTES = 64 << 20
MAX_FAN_OUT = 100_000
# Memory overhead per hash table entry, excluding its content.
ENTRY_BYTES = 400
# Maximum rows per pre-aggregation batch, which also caps the rows that share one ``leader``.
ROWS_PER_STRETCH = 50_000

# ``leader`` is the highest-priority row among a row's duplicates in the same batch. Only leader
# rows carry their content and duplicate count to the next stage.
_RECORD = (
    "row bigint, doc_id bigint, text_key bigint, n_chars int, digest binary,"
    " leader bigint, copies bigint, content binary"
)
_VERDICT = "keep_row bigint, keep_id bigint, group_size bigint"


@dataclass(slots=True)
class DuplicateGroup:
    """A distinct content value, its occurrence count, and the highest-priority row to keep."""

    content: bytes
    digest: bytes
    copies: int = 0
    claim: tuple = (math.inf,)
    row: int | None = None
    doc_id: int | None = None

    def add(self, record: dict) -> None:
        """Add a record's count and update the row to keep: longest text, then smallest id."""
        doc_id = record["doc_id"]
        sort_key = (
            -record["n_chars"],
            doc_id is None,
            doc_id or 0,
            record["text_key"],
            record["row"],
        )
        self.copies += record["copies"]
        if sort_key < self.claim:
            self.claim, self.row, self.doc_id = sort_key, record["row"], doc_id


class ContentHashTable:
    """A memory-bounded open-addressing hash table with linear probing, keyed by content."""

    def __init__(self, max_bytes: float = math.inf):
        self._slots: list[DuplicateGroup | None] = [None] * 64
        self._size = 0
        self._free_bytes = max_bytes

    @property
    def is_full(self) -> bool:
        """Whether the memory budget is exhausted and new keys are rejected."""
        return self._free_bytes <= 0

    def group_of(self, content: bytes, digest: bytes) -> DuplicateGroup | None:
        """Get or create the group for ``content``; return None for new content when full."""
        slot = self._probe(content, digest)
        group = self._slots[slot]
        if group is None and not self.is_full:
            group = self._slots[slot] = DuplicateGroup(content, digest)
            self._size += 1
            self._free_bytes -= len(content) + ENTRY_BYTES
            if 2 * self._size > len(self._slots):
                self._grow()
        return group

    def _probe(self, content: bytes, digest: bytes) -> int:
        slot = int.from_bytes(digest[:8]) % len(self._slots)
        while (group := self._slots[slot]) is not None and group.content != content:
            slot = (slot + 1) % len(self._slots)
        return slot

    def _grow(self) -> None:
        groups, self._slots = filter(None, self._slots), [None] * (2 * len(self._slots))
        for group in groups:
            self._slots[self._probe(group.content, group.digest)] = group


def mark_exact_duplicates(
    documents: DataFrame,
    bucket_bytes: int = BUCKET_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
    empty. The longest original text is kept, with ties broken by smallest id, nulls last. Repeated
    rows are all counted and returned, but only one row per group is ``kept``. Other columns are
    ignored.

    A task holds about ``bucket_bytes`` of distinct content, or one text if that is larger, and each
    pass creates at most ``max_fan_out`` buckets. Duplicates are pre-aggregated map-side, so even a
    hot key covering a third of all rows is shuffled to its bucket only once per input batch.
    """
    return _verdicts(documents, bucket_bytes, max_fan_out).drop("text_key")


def drop_exact_duplicates(
    documents: DataFrame,
    bucket_bytes: int = BUCKET_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return the rows kept by ``mark_exact_duplicates``, with all their original columns."""
    return filter_kept_documents(
        documents, _verdicts(documents, bucket_bytes, max_fan_out)
    )


def _verdicts(documents: DataFrame, bucket_bytes: int, max_fan_out: int) -> DataFrame:
    if bucket_bytes < 1 or max_fan_out < 1:
        raise ValueError("bucket_bytes and max_fan_out must be positive.")
    cores = documents.sparkSession.sparkContext.defaultParallelism
    texts = select_id_and_text(documents).selectExpr(
        "doc_id",
        TEXT_KEY,
        "length(nvl(text, '')) AS n_chars",
        "binary(nvl(text, '')) AS content",
    )
    preaggregate = partial(_preaggregate_duplicates, max_bytes=bucket_bytes)
    deduplicate = partial(_deduplicate_bucket, max_bytes=bucket_bytes)
    records, pending_bytes = _spill(map_records(texts, preaggregate, _RECORD))
    spills = [records]
    while pending_bytes or len(spills) == 1:
        num_buckets = min(
            max(cores, math.ceil(1.25 * pending_bytes / bucket_bytes)), max_fan_out
        )
        pending = spills[-1].filter("copies IS NOT NULL")
        bucketed = pending.repartition(
            num_buckets, F.xxhash64(F.lit(len(spills)), "digest")
        )
        result, pending_bytes = _spill(
            map_records(bucketed, deduplicate, f"{_RECORD}, {_VERDICT}")
        )
        spills.append(result)

    resolved = reduce(DataFrame.union, spills[1:]).filter("group_size IS NOT NULL")
    leader_results = resolved.select("leader", "keep_row", "keep_id", "group_size")
    return records.join(leader_results, "leader").selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "row = keep_row AS kept",
        "lower(hex(digest)) AS text_sha256",
        "text_key",
    )


def _spill(records: DataFrame) -> tuple[DataFrame, int]:
    """Stage records and measure the hash table bytes needed by those that still carry content."""
    observation = Observation()
    required_bytes = F.expr(f"sum(octet_length(content) + {ENTRY_BYTES}L) AS needed")
    return (
        stage(records.observe(observation, required_bytes)),
        observation.get["needed"] or 0,
    )


def _preaggregate_duplicates(records: Iterator[dict], max_bytes: int) -> Iterator[dict]:
    """Assign row ids, normalise content, and select a leader per duplicate group in each batch."""
    indexed_records = enumerate(records, TaskContext.get().partitionId() << 36)
    while True:
        table, members = ContentHashTable(max_bytes), []
        for row_id, record in islice(indexed_records, ROWS_PER_STRETCH):
            content = record.pop("content").translate(None, WHITESPACE)
            record.update(row=row_id, digest=sha256(content).digest(), copies=1)
            group = table.group_of(content, record["digest"])
            group.add(record)
            members.append((record, group))
            if table.is_full:
                break
        if not members:
            return
        for record, group in members:
            payload = {"copies": group.copies, "content": group.content}
            is_leader = record["row"] == group.row
            yield record | {"leader": group.row} | (
                payload if is_leader else {"copies": None}
            )


def _deduplicate_bucket(records: Iterator[dict], max_bytes: int) -> Iterator[dict]:
    """Yield a result for each leader that fits in the table, and overflow records unchanged.

    A full table rejects all new keys, so a text's duplicates are all resolved or all spilled.
    """
    table, members = ContentHashTable(max_bytes), []
    for record in records:
        if group := table.group_of(record["content"], record["digest"]):
            group.add(record)
            members.append((record["row"], group))
        else:
            yield record
    for leader, group in members:
        result = {
            "keep_row": group.row,
            "keep_id": group.doc_id,
            "group_size": group.copies,
        }
        yield {"leader": leader, **result}
