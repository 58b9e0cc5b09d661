"""Text processing within a task: size-bounded blocks and vectorised word splitting."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runlore.batches import configure_arrow_batch_size
from runlore.frames import ensure_parallelism

WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()
BLOCK_BYTES = 2 << 20
# Per-row overhead added to the text size, so that blocks of tiny texts have a bounded row count.
ROW_BYTES = 1 << 10


def prepare_text_partitions(df: DataFrame) -> DataFrame:
    """Configure small Arrow batches and ensure a partition per core, even for a small corpus."""
    configure_arrow_batch_size(df.sparkSession)
    return ensure_parallelism(df, task_bytes=512 << 10, split_bytes=2 << 20)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with computed columns."""
    return documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield slices of about ``BLOCK_BYTES`` with their full texts, treating null as empty."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        block_ids = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
        for start, stop in pairwise(
            np.flatnonzero(np.diff(block_ids, prepend=-1, append=-1))
        ):
            block = batch.slice(start, stop - start)
            yield block, block["text"].fill_null("")
        # Workers are reused, and would otherwise keep the peak memory of every operator they ran.
        pa.default_memory_pool().release_unused()


def map_texts(
    documents: DataFrame,
    transform: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    keep_text: bool = False,
) -> DataFrame:
    """Replace ``text`` with the ``schema_ddl`` columns that ``transform`` computes per block."""
    passthrough_schema = (documents if keep_text else documents.drop("text")).schema
    computed_schema = StructType.fromDDL(schema_ddl)
    schema = StructType(passthrough_schema.fields + computed_schema.fields)
    types = to_arrow_schema(computed_schema).types

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in iter_text_blocks(batches):
            computed = [
                pa.array(values, dtype)
                for values, dtype in zip(transform(texts), types)
            ]
            yield pa.record_batch(
                block.select(passthrough_schema.names).columns + computed, schema.names
            )

    return prepare_text_partitions(documents).mapInArrow(map_partition, schema)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position up to the last offset."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order; much faster than ``np.unique`` on integers."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


@dataclass(frozen=True)
class Words:
    """The words of several texts, flattened and dictionary-encoded.

    Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``. ``codes`` holds each word's
    vocabulary index, and ``starts`` and ``ends`` hold its byte offsets in the concatenated texts.
    Operate on ``vocabulary`` to process each distinct word only once.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        """Split texts on the given ASCII separators."""
        data, offsets = to_bytes_and_offsets(texts)
        is_word_byte = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(data.tobytes().translate(is_word_byte), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        buffers = map(
            pa.py_buffer,
            (
                lengths_to_offsets(ends - starts),
                data.tobytes().translate(None, separators),
            ),
        )
        encoded = pa.LargeStringArray.from_buffers(
            len(starts), *buffers
        ).dictionary_encode()
        bounds = np.searchsorted(starts, offsets)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds, starts, ends)
