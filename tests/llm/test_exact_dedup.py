from hashlib import sha256
from random import Random

from runlore.llm import exact_dedup, queries, queries_sql
from runlore.llm.exact_dedup import (
    ContentHashTable,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import assert_matches_sql, data_dir, collect_sorted_tuples


def test_query_matches_reference_sql(spark):
    folder = data_dir("sf0.01")
    assert_matches_sql(
        queries.exact_copies(spark, folder), folder, queries_sql.EXACT_COPIES
    )


def test_hash_collisions_do_not_merge_groups():
    table = ContentHashTable()
    contents = [b"%d" % n for n in range(200)]
    groups = [table.group_of(content, b"collides") for content in contents]
    assert [group.content for group in groups] == contents
    assert all(table.group_of(group.content, b"collides") is group for group in groups)


def test_full_hash_table_returns_existing_groups():
    table = ContentHashTable(max_bytes=1)
    existing = table.group_of(b"first", b"1")
    assert (
        table.group_of(b"second", b"2") is None
        and table.group_of(b"first", b"1") is existing
    )


def test_repartitions_oversized_buckets(spark, tmp_path, monkeypatch):
    rng = Random(1)
    spills = []
    original_spill = exact_dedup._spill
    texts = [generate_text(rng, 8) for _ in range(60)] + ["hot text"] * 30
    rows = [
        (n, rng.choice(texts) + rng.choice(["", " ", "\r\n", "\v"])) for n in range(400)
    ]
    docs = documents(spark, rows).coalesce(2)

    def record_spill(df):
        spills.append(original_spill(df))
        return spills[-1]

    monkeypatch.setattr(exact_dedup, "_spill", record_spill)
    marked = mark_exact_duplicates(docs, bucket_bytes=4000, max_fan_out=2)
    assert_matches_sql(
        marked, write_corpus(tmp_path, documents=docs), queries_sql.EXACT_COPIES
    )
    spill_sizes = [size for _, size in spills]
    assert len(spill_sizes) > 3 and spill_sizes == sorted(spill_sizes, reverse=True)
    assert spills[0][0].filter("content = binary('hottext')").count() < 50


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    marked = mark_exact_duplicates(docs)
    assert collect_sorted_tuples(marked, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (1, 3, 3, False),
        (2, 3, 3, False),
        (3, 3, 3, True),
        (4, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 1, True),
        (6, 6, 1, True),
    ]
    digests = dict(collect_sorted_tuples(marked, "doc_id", "text_sha256"))
    assert digests[6] == sha256("😀Ünï\u00a0çödé\x00123".encode()).hexdigest()
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert collect_sorted_tuples(deduped, "doc_id", "kept") == [
        (n, "mine") for n in (None, 3, 4, 5, 6)
    ]


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(documents(spark, [])).isEmpty()
