"""Tests for ARC and WARC handling. All archives, including the corrupt ones, are synthetic."""

import gzip
from datetime import UTC, datetime
from hashlib import sha256
from io import BytesIO

import pytest
from hypothesis import given
from hypothesis import strategies as st

from runlore.errors import IntegrityError
from runlore.llm.archive_formats import (
    ArcReader,
    maybe_decompress,
    encode_warc_record,
    iter_warc_records,
)
from runlore.llm.archives import convert_arc, read_warc
from tests.support import records, collect_sorted_tuples

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"


def capture(
    version: int, url: str, block: bytes, day: int = 1, kind: str = "text/html"
) -> bytes:
    v2_fields = " 200 - - 0 old.arc" * (version == 2)
    header = f"{url} 192.0.2.1 199609{day:02}120000 {kind}{v2_fields} {len(block)}\n"
    return header.encode() + block + b"\n"


def description(version: int) -> bytes:
    return capture(
        version, "filedesc://old.arc", b"%d 0 Test\nURL\n" % version, 1, "text/plain"
    )


def parse_archive(data: bytes) -> tuple[list, int]:
    reader = ArcReader(maybe_decompress(BytesIO(data)))
    return list(reader), reader.skipped_bytes


@given(
    st.lists(st.binary() | st.just(capture(1, "http://inner/", b"x"))),
    st.sampled_from([1, 2]),
)
def test_splits_records_by_declared_length(blocks, version):
    parts = [
        description(version),
        *(capture(version, "http://a/", block) for block in blocks),
    ]
    for data in (b"".join(parts), b"".join(map(gzip.compress, parts))):
        parsed, skipped = parse_archive(data)
        assert [record.block for record in parsed[1:]] == blocks and not skipped
        assert {(record.version, record.is_truncated) for record in parsed} == {
            (version, False)
        }


def test_reads_concatenated_arc_versions_and_skips_corrupt_data():
    data = description(1) + capture(
        1, "http://a/ä b", b"1", kind="text/html; charset=x"
    )
    data += b"rubbish\n" + capture(1, "http://bad-date/", b"", day=31)
    data += description(2) + capture(2, "http://b/", b"2", day=9)
    data += capture(2, "http://c/", b"345")[:-2]
    parsed, skipped = parse_archive(data)
    assert [
        (r.version, r.url, r.content_type, r.block) for r in parsed if r.url[0] == "h"
    ] == [
        (1, "http://a/%C3%A4%20b", "text/html; charset=x", b"1"),
        (2, "http://b/", "text/html", b"2"),
        (2, "http://c/", "text/html", b"34"),
    ]
    assert parsed[-1].is_truncated and skipped > len("rubbish")
    assert parsed[-2].captured_at == datetime(1996, 9, 9, 12, tzinfo=UTC)
    truncated, _ = parse_archive(
        gzip.compress(capture(1, "http://a/", bytes(range(256))), 0)[:-100]
    )
    assert truncated[0].is_truncated and bytes(range(256)).startswith(
        truncated[0].block
    )


def test_rejects_corrupt_warc_record():
    record = gzip.decompress(encode_warc_record({"WARC-Type": "resource"}, b"payload"))
    assert [block for _, block in iter_warc_records(BytesIO(record * 2))] == [
        b"payload"
    ] * 2
    for corrupt in (
        record.replace(b"payload", b"paylode"),
        record[:-6],
        b"junk\n" + record,
    ):
        with pytest.raises(IntegrityError):
            list(iter_warc_records(BytesIO(corrupt)))


def test_converts_arc_directory_to_readable_warc(spark, tmp_path):
    page = b"p" * 100
    long_page = bytes(range(256)) * 20_000
    small = b"s" * 99
    source = tmp_path / "old crawl"
    target = tmp_path / "new"
    (source / "1996").mkdir(parents=True)
    v1_rows = [("http://late/", HTTP_HEADER + page, 5)] * 2 + [
        ("http://s1/", HTTP_HEADER + small)
    ]
    v1_rows += [
        ("http://empty/", HTTP_HEADER),
        ("dns:a.example", b"192.0.2.1"),
        ("ftp://file/", page),
    ]
    v2_rows = [
        ("http://early/", HTTP_HEADER + page, 2),
        ("http://s2/", HTTP_HEADER + small),
    ]
    v2_rows += [("http://long/", HTTP_HEADER + long_page)]
    (source / "a.arc").write_bytes(
        description(1) + b"".join(capture(1, *c) for c in v1_rows)
    )
    members = [description(2), *(capture(2, *c) for c in v2_rows)]
    (source / "1996" / "a.arc.gz").write_bytes(b"".join(map(gzip.compress, members)))

    manifest = convert_arc(spark, str(source), str(target))
    counts = collect_sorted_tuples(manifest, "source", "records", "revisits")
    assert counts == [("1996/a.arc.gz", 4, 0), ("a.arc", 7, 2)]
    converted = records(read_warc(spark, str(target)))
    by_url = {record["url"]: record for record in converted}
    assert len({record["record_id"] for record in converted}) == 11
    assert {
        url: (r["record_type"], r["payload"]) for url, r in by_url.items() if url
    } == {
        "http://early/": ("response", page),
        "http://late/": ("revisit", b""),
        "http://s1/": ("response", small),
        "http://s2/": ("response", small),
        "http://empty/": ("response", b""),
        "http://long/": ("response", long_page),
        "dns:a.example": ("response", b"192.0.2.1"),
        "ftp://file/": ("resource", page),
    }
    revisit = by_url["http://late/"]
    assert revisit["refers_to"] == by_url["http://early/"]["record_id"]
    assert revisit["payload_digest"] == f"sha256:{sha256(page).hexdigest()}"
    assert revisit["captured_at"] == datetime(1996, 9, 5, 12, tzinfo=UTC)
    assert by_url[None]["record_type"] == "warcinfo"

    first_output = {path.name: path.read_bytes() for path in target.iterdir()}
    convert_arc(spark, str(source), str(target))
    assert {path.name: path.read_bytes() for path in target.iterdir()} == first_output


def test_handles_directory_without_archives(spark, tmp_path):
    assert convert_arc(spark, str(tmp_path), str(tmp_path / "new")).isEmpty()
    assert read_warc(spark, str(tmp_path / "new")).isEmpty()
