"""Split text into overlapping chunks and compute chunk-level changes from edits.

Text is split in a single regex pass. Extracting each chunk with ``substring`` would rescan the
UTF-8 text from the start every time, which is quadratic in the page length.
Lengths and offsets are measured in code points.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlore.frames import stage_with_count
from runlore.functions.columns import sql_string_literal
from runlore.functions.file_names import is_page, page_job_id, page_job_name
from runlore.operators.joins import broadcast_keys_if_small, prefilter_if_broadcastable
from runlore.operators.ranking import first_per_group

# A chunk may end early at a line break, but only after this fraction of the chunk size.
EARLIEST_BREAK = 0.8
# Unicode White_Space characters; excludes four separator controls that str.isspace() also accepts.
WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


@dataclass(frozen=True)
class Chunking:
    """Chunk size and overlap between consecutive chunks."""

    size: int = 800
    overlap: int = 100

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                f"The overlap must be at least 0 and below the size, got {self}."
            )

    @property
    def stride(self) -> int:
        """The distance between the start offsets of consecutive full-size chunks."""
        return self.size - self.overlap

    def cuts(self, text_col: str) -> Column:
        """Split a text column into untrimmed chunks, each one stride plus the following overlap."""
        strides = f"regexp_extract_all(`{text_col}`, '(?s).{{1,{self.stride}}}+', 0)"
        following_text = f"array_join(slice(parts, i + 2, {math.ceil(self.overlap / self.stride)}), '')"
        chunks = f"transform(parts, (part, i) -> part || left({following_text}, {self.overlap}))"
        # A single-element array binds the strides to a variable, so the text is split only once.
        return F.expr(f"transform(array({strides}), parts -> {chunks})[0]")


DEFAULT_CHUNKING = Chunking()


def chunk_fixed(
    df: DataFrame, text_col: str, chunking: Chunking = DEFAULT_CHUNKING
) -> DataFrame:
    """Replace ``text_col`` with ``chunk_index`` and ``content``, producing one row per chunk.

    Leading and trailing spaces are trimmed. Empty chunks are dropped, leaving gaps in the indices.
    """
    other_columns = [name for name in df.columns if name != text_col]
    return (
        df.select(
            *other_columns,
            F.posexplode(chunking.cuts(text_col)).alias("chunk_index", "content"),
        )
        .withColumn("content", F.trim("content"))
        .filter("content != ''")
    )


def chunk_on_newlines(
    df: DataFrame, text_col: str, chunking: Chunking = DEFAULT_CHUNKING
) -> DataFrame:
    """Like ``chunk_fixed``, but end each chunk after the last newline in its final 20%, if any.

    Chunks are trimmed of Unicode whitespace and numbered consecutively. ``span_start`` and
    ``span_end`` are their offsets before trimming.
    """
    min_length = int(chunking.size * EARLIEST_BREAK)
    overlap = chunking.overlap
    if overlap > min_length:
        raise ValueError(
            f"The overlap must not exceed {min_length}, or chunks would not advance."
        )

    def build_pattern(overlap_length: int) -> str:
        max_length = chunking.size - overlap_length
        return rf".{{1,{max_length}}}+\z|.{{{min_length - overlap_length},{max_length - 1}}}\n|.{{{max_length}}}"

    # Split into non-overlapping parts, then prepend the overlap from the preceding text to each.
    parts = F.regexp_extract_all(
        text_col, F.lit(rf"(?s)\A(?:{build_pattern(0)})|{build_pattern(overlap)}"), 0
    )
    lookback = overlap // (min_length + 1 - overlap) + 1
    preceding_text = f"array_join(slice(parts, greatest(i - {lookback}, 0) + 1, least(i, {lookback})), '')"
    spans = f"""transform(parts, (part, i) -> struct(
        if(i = 0, 0, ends[i] - {overlap}) AS span_start,
        ends[i + 1] AS span_end,
        btrim(right({preceding_text}, {overlap}) || part, {sql_string_literal(WHITE_SPACE)}) AS content))"""
    end_offsets = "aggregate(parts, array(0), (e, part) -> e || array(element_at(e, -1) + length(part)))"
    other_columns = [name for name in df.columns if name != text_col]
    # Exploding a single-element array evaluates it once; a plain column could be inlined per span.
    return (
        df.select(*other_columns, F.explode(F.array(parts)).alias("parts"))
        .selectExpr("*", f"explode(array({end_offsets})) AS ends")
        .selectExpr(
            "*",
            f"posexplode(filter({spans}, s -> s.content != '')) AS (chunk_index, s)",
        )
        .select(*other_columns, "chunk_index", "s.*")
    )


def page_chunks(
    files: DataFrame,
    created_at: datetime | Column,
    chunking: Chunking = DEFAULT_CHUNKING,
) -> DataFrame:
    """Build chunk table rows from the pages in ``files``, passing other columns through.

    ``chunk_id`` depends only on the file name and chunk index, so it is stable across retries and
    rebuilds, and an index can be refreshed incrementally.
    """
    pages = files.filter(is_page("file_name")).withColumns(
        {"job_id": page_job_id("file_name"), "job_name": page_job_name("file_name")}
    )
    metadata_columns = {
        "chunk_id": F.expr("left(sha2(concat(file_name, '/', chunk_index), 256), 32)"),
        "created_at": F.lit(created_at),
    }
    chunks = chunk_fixed(pages, "content", chunking).withColumns(metadata_columns)
    return chunks.withColumnRenamed("file_name", "source_file")


def chunk_stats(files: DataFrame, chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Return one row with the page count, chunk count and average chunks per page."""
    chunk_arrays = files.filter(is_page("file_name")).select(
        chunking.cuts("content").alias("cuts")
    )
    return chunk_arrays.selectExpr(
        "count(*) AS file_count",
        "coalesce(sum(array_size(filter(cuts, c -> trim(c) != ''))), 0) AS chunk_count",
    ).selectExpr(
        "*", "round(chunk_count / greatest(file_count, 1), 1) AS chunks_per_file"
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each page. Null content marks a deletion."""
    return first_per_group(
        edits.filter(is_page("file_name")), ["file_name"], [F.desc("edit_id")]
    )


def apply_edits(files: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply page edits to ``files`` and return the resulting ``file_name`` and ``content``."""
    unchanged = files.join(edits.filter(is_page("file_name")), "file_name", "left_anti")
    upserts = get_latest_edits(edits).filter("content IS NOT NULL")
    return unchanged.select("file_name", "content").union(
        upserts.select("file_name", "content")
    )


def chunk_changes(
    files: DataFrame, edits: DataFrame, chunking: Chunking = DEFAULT_CHUNKING
) -> DataFrame:
    """Return the chunks inserted, updated or deleted by applying ``edits`` to ``files``.

    Only edited pages are chunked, and their old and new versions are compared within one row.
    """
    edited_files = prefilter_if_broadcastable(files, edits, ["file_name"])
    chunk_pairs = F.arrays_zip(
        chunking.cuts("earlier").alias("old"), chunking.cuts("content").alias("new")
    )
    return (
        get_latest_edits(edits)
        .join(
            edited_files.selectExpr("file_name", "content AS earlier"),
            "file_name",
            "left",
        )
        .fillna("", ["earlier", "content"])
        .select("file_name", F.posexplode(chunk_pairs).alias("chunk_index", "pair"))
        .selectExpr(
            "file_name", "chunk_index", "trim(pair.old) AS old", "trim(pair.new) AS new"
        )
        .fillna("", ["old", "new"])
        .filter("old != new")
        .selectExpr(
            "file_name AS source_file",
            "chunk_index",
            "if(old = '', 'insert', if(new = '', 'delete', 'update')) AS change_type",
            "nullif(old, '') AS old_content",
            "nullif(new, '') AS new_content",
        )
    )


def compute_change_feed(
    old: DataFrame, new: DataFrame, compare_columns: Sequence[str]
) -> DataFrame:
    """Compute the change feed between two chunk tables, comparing ``compare_columns``.

    Each change has a ``change_type`` and the new row's values; deletes carry only the ``chunk_id``.
    """
    keys, key_count = _find_changed_keys(old, new, compare_columns)
    upserts = new.join(broadcast_keys_if_small(keys, key_count), "chunk_id")
    return keys.filter("change_type = 'delete'").unionByName(
        upserts, allowMissingColumns=True
    )


def compute_row_changes(
    old: DataFrame, new: DataFrame, compare_columns: Sequence[str]
) -> DataFrame:
    """Like ``compute_change_feed``, but with old values in delete and ``update_preimage`` rows."""
    keys = broadcast_keys_if_small(*_find_changed_keys(old, new, compare_columns))
    preimages = old.join(keys, "chunk_id")
    preimages = preimages.replace("update_postimage", "update_preimage", "change_type")
    return preimages.unionByName(new.join(keys, "chunk_id"))


def apply_row_changes(chunks: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply one commit's stored ``compute_row_changes`` output to a chunk table."""
    keys = broadcast_keys_if_small(changes.select("chunk_id"), changes.count())
    upserts = changes.filter("change_type IN ('insert', 'update_postimage')").select(
        chunks.columns
    )
    return chunks.join(keys, "chunk_id", "left_anti").unionByName(upserts)


def _find_changed_keys(
    old: DataFrame, new: DataFrame, compare_columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return each changed ``chunk_id`` with its ``change_type``, and the number of changes.

    Only keys and digests are shuffled.
    """
    digest = f"unhex(sha2(to_json(struct({', '.join(compare_columns)})), 256))"
    new_digests = new.selectExpr("chunk_id", f"{digest} AS wanted")
    old_digests = old.selectExpr("chunk_id", f"{digest} AS held")
    change_type = "nvl2(held, nvl2(wanted, 'update_postimage', 'delete'), 'insert') AS change_type"
    changed = new_digests.join(old_digests, "chunk_id", "full").filter(
        "NOT wanted <=> held"
    )
    return stage_with_count(changed.selectExpr("chunk_id", change_type))
