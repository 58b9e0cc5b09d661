"""Convert folders of legacy ARC files to WARC, and read WARC files.

Tasks stream whole files, one record at a time, and payloads are never shuffled. Duplicate payloads
are detected across all files using a digest index.
"""

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlore.frames import stage, stage_with_count
from runlore.llm.archive_formats import (
    ArcReader,
    ArcRecord,
    digest,
    split_http_response,
    maybe_decompress,
    encode_warc_record,
    iter_warc_records,
)
from runlore.llm.records import map_records
from runlore.operators.joins import lookup_join, disable_broadcast
from runlore.sources.storage import Folder, resolve_file_system, whole_file

# Standard WARC profile URI for a revisit whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
TASKS_PER_CORE = 8

_INDEX_SCHEMA = (
    "name string, offset bigint, record_id string, url string, captured_at timestamp,"
    " http_head string, payload_bytes bigint, payload_digest string"
)
_MANIFEST_SCHEMA = (
    "source string, target string, records bigint, revisits bigint, truncated bigint,"
    " skipped_bytes bigint"
)


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 100,
    precedence: str = "captured_at",
) -> DataFrame:
    """Write a ``.warc.gz`` file into ``target`` for each ``.arc`` or ``.arc.gz`` under ``source``.

    A file description becomes a ``warcinfo`` record, an HTTP or DNS response a ``response``, and
    any other capture a ``resource``. HTTP payloads of at least ``min_revisit_bytes`` are
    deduplicated: the first response keeps the payload and the rest become ``revisit`` records that
    refer to it. ``precedence`` is the SQL expression over ``url``, ``captured_at`` and
    ``http_head`` that orders them, nulls last; ties are broken by file name and offset.

    Record ids derive from the file name and record offset, so reruns and task retries write
    identical bytes. Returns a manifest with one row of counts per file, including truncated records
    and skipped bytes. The manifest is empty if the folder has no archives.
    """
    files, file_count = stage_with_count(_list_files(spark, source, "*.{arc,arc.gz}"))
    num_tasks = max(
        1, min(file_count, TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    index = map_records(files.repartition(num_tasks), _index_responses, _INDEX_SCHEMA)
    sort_keys = (
        f"({precedence}) IS NULL AS is_last, {precedence} AS place, name, offset"
    )
    capture_expr = f"struct({sort_keys}, record_id, url, captured_at) AS capture"
    candidates = index.filter(f"payload_bytes >= {min_revisit_bytes}")
    index = stage(candidates.selectExpr("payload_digest", capture_expr))
    by_digest = index.groupBy("payload_digest")
    originals = by_digest.agg(
        F.expr("min(capture) AS original"), F.expr("count(*) AS captures")
    )
    duplicates = lookup_join(
        index, stage(originals.filter("captures > 1")), ["payload_digest"], "capture"
    )
    revisit_expr = (
        "struct(capture.offset, original.record_id, original.url, original.captured_at)"
    )
    by_file = duplicates.filter("capture.record_id != original.record_id").groupBy(
        "capture.name"
    )
    revisits = by_file.agg(F.expr(f"collect_list({revisit_expr}) AS revisits"))

    folder = Folder(spark, target)
    folder.create()
    inputs = files.join(disable_broadcast(revisits), "name", "left").repartition(
        num_tasks
    )
    return stage(
        map_records(
            inputs, partial(_convert_files, target_uri=folder.uri), _MANIFEST_SCHEMA
        )
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a folder, returning one row per record.

    ``fields`` maps lowercase WARC header names to values, and the main headers are also columns.
    Each block is split into ``http_head`` (empty if it is not an HTTP response) and ``payload``.
    A truncated record or a SHA-256 block digest mismatch fails the job.
    """
    schema = "file string, fields map<string, string>, http_head string, payload binary"
    return map_records(
        _list_files(spark, folder, "*.{warc,warc.gz}"), _read_files, schema
    ).selectExpr(
        "fields['warc-type'] AS record_type",
        "fields['warc-record-id'] AS record_id",
        "fields['warc-target-uri'] AS url",
        "try_cast(fields['warc-date'] AS timestamp) AS captured_at",
        "fields['warc-payload-digest'] AS payload_digest",
        "fields['warc-refers-to'] AS refers_to",
        "*",
    )


def _list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List the ``path`` and folder-relative ``name`` of matching files without opening them."""
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
    reader = spark.read.format("binaryFile").options(**options)
    prefix = Folder(spark, folder).location.rstrip("/") + "/"
    return reader.load(folder).selectExpr(
        "path", f"substring(path, {len(prefix) + 1}) AS name"
    )


@contextmanager
def _open_archive(path: str) -> Iterator[BinaryIO]:
    file_system, location = resolve_file_system(quote(path, safe="/:@"))
    with file_system.open_input_stream(location, compression=None) as stream:
        yield maybe_decompress(stream)


def _index_responses(files: Iterator[dict]) -> Iterator[dict]:
    for file in files:
        with _open_archive(file["path"]) as stream:
            for record in ArcReader(stream):
                head, payload = split_http_response(record.block)
                if head and not record.is_truncated:
                    yield {
                        "name": file["name"],
                        "offset": record.offset,
                        "record_id": _make_record_id(file["name"], record),
                        "url": record.url,
                        "captured_at": record.captured_at,
                        "http_head": head.decode("latin-1"),
                        "payload_bytes": len(payload),
                        "payload_digest": digest(payload),
                    }


def _convert_files(files: Iterator[dict], target_uri: str) -> Iterator[dict]:
    file_system, folder = resolve_file_system(target_uri)
    for file in files:
        originals = {revisit["offset"]: revisit for revisit in file["revisits"] or ()}
        target = quote(file["name"].removesuffix(".arc.gz"), safe="") + ".warc.gz"
        counts = Counter(records=0, revisits=0, truncated=0)
        warcinfo_id = None
        with _open_archive(file["path"]) as stream, whole_file(
            file_system, folder, target
        ) as output:
            reader = ArcReader(stream)
            for record in reader:
                fields, block = _arc_to_warc_record(
                    file["name"], record, originals.get(record.offset)
                )
                if fields["WARC-Type"] == "warcinfo":
                    fields["WARC-Filename"], warcinfo_id = (
                        target,
                        fields["WARC-Record-ID"],
                    )
                else:
                    fields["WARC-Warcinfo-ID"] = warcinfo_id
                output.write(encode_warc_record(fields, block))
                is_revisit = fields["WARC-Type"] == "revisit"
                counts.update(
                    records=1, revisits=is_revisit, truncated=record.is_truncated
                )
        counts["skipped_bytes"] = reader.skipped_bytes
        yield {"source": file["name"], "target": target, **counts}


def _arc_to_warc_record(
    file_name: str, record: ArcRecord, original: dict | None
) -> tuple[dict, bytes]:
    """Convert an ARC record to the equivalent WARC header fields and content block."""
    head, payload = split_http_response(record.block)
    fields = {
        "WARC-Type": (
            "response" if head or record.url.startswith("dns:") else "resource"
        ),
        "WARC-Record-ID": _make_record_id(file_name, record),
        "WARC-Date": _format_warc_date(record.captured_at),
    }
    if record.url.startswith("filedesc:"):
        description = re.sub(rb"\s+", b" ", record.block).strip()
        template = (
            b"format: WARC File Format 1.1\r\narc-version: %d\r\ndescription: %b\r\n"
        )
        fields |= {"WARC-Type": "warcinfo", "Content-Type": "application/warc-fields"}
        return fields, template % (record.version, description)

    has_mime_type = "/" in record.content_type
    declared_type = record.content_type if has_mime_type else "application/octet-stream"
    fields |= {
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": None if record.ip in ("-", "0", "0.0.0.0") else record.ip,
        "WARC-Payload-Digest": digest(payload),
        "WARC-Truncated": "unspecified" if record.is_truncated else None,
        "Content-Type": "application/http;msgtype=response" if head else declared_type,
    }
    if original is None:
        return fields, record.block
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": _format_warc_date(original["captured_at"]),
    }
    return fields, head


def _make_record_id(file_name: str, record: ArcRecord) -> str:
    record_key = f"{file_name}#{record.offset} {record.url} {_format_warc_date(record.captured_at)}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).isoformat().replace("+00:00", "Z")


def _read_files(files: Iterator[dict]) -> Iterator[dict]:
    for file in files:
        with _open_archive(file["path"]) as stream:
            for fields, block in iter_warc_records(stream):
                head, payload = split_http_response(block)
                content = {"http_head": head.decode("latin-1"), "payload": payload}
                yield {"file": file["name"], "fields": fields, **content}
