"""Small edge-case tables with nulls, ties, duplicates and adversarial strings.

All data is synthetic, including the chat turns and the corrupted texts.
"""

import random

from tests.support import at

_random = random.Random(7)
_pick = _random.choice

_NAMES = [
    "Daily Load/EU",
    "daily_load",
    "DAILY_LOAD",
    "_hidden",
    ".dot",
    "a:b [x]*{y}?#",
    "100% %s",
    "pipe|name",
    "x__2",
    "Läufe 倉庫",
    "long" * 70,
    "nul\0name",
    "",
    "back\\slash",
    "idle",
]
_TAGS = [
    None,
    "",
    "{}",
    "[1]",
    '{"team": "red"',
    '{"team": "red"} tail',
    "{'team': 'red'}",
    "null",
    '{"team": "red", "a": 1, "team": "blue"}',
    '{"team": 2}',
    '{"team": "2"}',
    '{"Team": "x"}',
    '{"team": "red", "team": null}',
    ' {"k": {"a": [1, true]}, "b\\u00fcro": "S\\"d", "": ""}',
    '{"team": ""}',
]
_ERRORS = [
    None,
    None,
    "",
    " ",
    "disk 1 is full now",
    "disk 22 is full now\ntrace",
    "disk 3 is hot now",
    "tape 4 is hot now",
    "tape  is hot now",
    "\nonly a trace",
    "a" * 119 + "|tail",
    "🚫 `x` | y",
    "\uffff",
    "is hot now",
]
_TEXTS = [
    None,
    "",
    "   ",
    "???",
    "x",
    "a" * 700,
    "b" * 1401,
    "🚫" * 801,
    "head" + " " * 2000 + "tail",
    "\ufeffline one\r\nline two\r\n" * 90,
    "\u00a0\u3000 padded\t\n" * 120,
    "Läufe ÜBER 倉庫 x²",
    "daily load failed",
    "failed load daily",
    "daily_load is slow",
    "\n" * 1700,
]
_FILES = [
    "daily_load-eu__1.md",
    "daily_load__2.md",
    "daily_load__002.md",
    "old__3.md",
    "gone__99.md",
    "notes.md",
    "a b%20c+d.md",
    "a:b [x]*{y}?#__6.md",
    "倉庫__10.md",
    "line\nbreak.md",
    "x=1.md",
    "big__99999999999999999999.md",
    "_hidden__4.md",
    ".md",
    "upper.MD",
    "x__1.md\n",
    "log.md.gz",
    "back\\slash__14.md",
]
_SHORT_TEXTS = [text for text in _TEXTS if len(text or "") < 100]
_STATUSES = (
    ["SUCCESS"] * 5
    + ["FAILED"] * 3
    + ["TIMEDOUT", "CANCELLED", "SKIPPED", "failed", ""]
)
_TIMESTAMPS = [
    at(days=days, seconds=seconds)
    for days in (-40, -8, -1, 0, 1, 22, 23, 29, 30)
    for seconds in (-0.5, 0, 0.25, 59, 600)
]


def _random_job_id() -> int:
    return _pick([1] * 6 + [*range(2, 15), 99])


def _random_vector() -> list | None:
    gaussian = [_random.gauss(0, 1) for _ in range(64)]
    invalid = [None, [], [0.0] * 64, [1.0] * 63, [1.0] * 65]
    non_finite = [[*gaussian[1:], last] for last in (None, float("nan"), float("-inf"))]
    return _pick([gaussian] * 16 + [[1.0] * 64, [3.0] * 64] * 4 + invalid + non_finite)


def _add_duplicates(rows: list[dict]) -> list[dict]:
    with_duplicates = rows + rows[::3]
    return _random.sample(with_duplicates, len(with_duplicates))


def _make_job(job_id: int, name: str, tags: str | None) -> dict:
    return {
        "job_id": job_id,
        "job_name": name,
        "job_type": _pick(["ML", "ML", "ml", 'E"TL']),
        "description": _pick([None, "", "two\r\nlines | piped"]),
        "owner": _pick([None, "", " ", "Ann@x.example", "ann@x.example "]),
        "cluster_type": _pick([None, "unknown", "job_cluster"]),
        "schedule_cron": _pick([None, "", "0 * * * *"]),
        "tags": tags,
        "created_at": _pick([None, *_TIMESTAMPS]),
    }


def _make_run(run_id: int) -> dict:
    return {
        "run_id": run_id,
        "job_id": _random_job_id(),
        "job_name": _pick(_NAMES[:2]),
        "status": _pick(_STATUSES),
        "start_time": _pick([None, *_TIMESTAMPS]),
        "end_time": _pick([None, *_TIMESTAMPS]),
        "duration_seconds": _pick(
            [None, -3600, -74, 0, 1, 59, 60, 541, 600, 3600, 90005]
        ),
        "tasks": _pick([None, "", "a, b", "a, a, , b ", "c,d, ", "é, z"]),
        "error_message": _pick(_ERRORS),
        "triggered_by": _pick([None, "", "API"]),
        "run_url": _pick([None, "", "https://console.example/"]),
    }


def _make_record(record_id: int) -> dict:
    valid = "2025-07-01T08:30:00Z"
    invalid = [
        "",
        valid + "\n",
        valid[:-1],
        "2025-02-30T08:30:00Z",
        "2025-07-01T24:00:00Z",
    ]
    durations = [None, "0", "007", "999999999"] * 4 + ["", " 4", "-1", "٤", "1" * 10]
    return {
        "record_id": record_id,
        "sent_at": at(days=31),
        "run_id": _pick([None, *range(580, 620)]),
        "job_id": _pick([None, *(_random_job_id() for _ in range(9))]),
        "status": _pick([None, *_STATUSES]),
        "start_text": _pick([None, *[valid] * 10, "2024-02-29T23:59:59Z", *invalid]),
        "duration_text": _pick(durations),
        "task_names": _pick([None, [], [None], ["a", None, ""], ["a", "b"]]),
        "error_message": _pick(_ERRORS),
    }


def _make_chunk(number: int) -> dict:
    return {
        "chunk_id": f"chunk-{number:03d}",
        "job_id": _pick([None, _random_job_id(), _random_job_id()]),
        "job_name": _pick([None, "daily load"]),
        "chunk_index": _pick([None, 0, 1, 2]),
        "content": _pick(_SHORT_TEXTS),
        "source_file": _pick([None, "/pages/a.md"]),
    }


def _make_request(request_id: int) -> dict:
    def make_message() -> dict | None:
        content = _pick(
            [*_SHORT_TEXTS, " DAILY_load\tis  slow\n", "why does x__2 fail? and idle?"]
        )
        return _pick(
            [None, *({"role": r, "content": content} for r in ("user", "user", "User"))]
        )

    return {
        "request_id": request_id,
        "request_time": _pick([None, *_TIMESTAMPS]),
        "execution_duration_ms": _pick([None, 0, 10, 15, 9000]),
        "status_code": _pick([None, 200, 200, 429, 500, 599, 600]),
        "model_version": _pick([None, 1, 2]),
        "messages": _pick([None, [], *[[make_message() for _ in range(3)]] * 6]),
        "response": _pick([None, "", "Fine."]),
    }


def _make_search(key: str, number: int) -> dict:
    return {
        key: number,
        "query_text": _pick(_SHORT_TEXTS),
        "num_results": _pick([None, None, -1, 0, 1, 8, 20]),
        "query_embedding": _random_vector(),
    }


_CHANGES = [
    _make_chunk(number)
    | {"change_type": kind, "commit_version": version, "commit_time": at(days=2)}
    for number in range(60, 100)
    for version in (1, 2, 3)
    for kind in ("insert", "update_preimage", "update_postimage", "delete")
    if _random.random() < 0.3
]
_EDITS = [
    {
        "edit_id": n,
        "file_name": _pick([*_FILES, "new.md"]),
        "content": _pick([None, None, *_TEXTS]),
    }
    for n in range(30)
]
_TURNS = [
    {
        "conv_id": n % 15,
        "turn": _pick([None, 0, 1]),
        "role": _pick([None, "user", "assistant"]),
    }
    | {"text": _pick(_SHORT_TEXTS)}
    for n in range(70)
]

EDGE_CASE_TABLES = {
    "jobs": [
        _make_job(n, name, tags)
        for n, (name, tags) in enumerate(zip(_NAMES, _TAGS), start=1)
    ],
    "job_runs": [_make_run(run_id) for run_id in _random.sample(range(600), 600)],
    "run_records": _add_duplicates(
        [_make_record(record_id) for record_id in range(150)]
    ),
    "kb_files": [
        {
            "file_name": name,
            "content": _TEXTS[n % len(_TEXTS)],
            "modified_at": _pick(_TIMESTAMPS),
        }
        for n, name in enumerate(_FILES + [f"more{n}__1.md" for n in range(16)])
    ],
    "kb_file_edits": _add_duplicates(
        [edit | {"edited_at": at(days=31)} for edit in _EDITS]
    ),
    "kb_chunks": [_make_chunk(number) for number in range(80)],
    "kb_index": [
        _make_chunk(number) | {"embedding": _random_vector()}
        for number in range(10, 130)
    ],
    "chunk_feed": _add_duplicates(_CHANGES),
    "request_log": _add_duplicates(
        [_make_request(request_id) for request_id in range(120)]
    ),
    "search_requests": [_make_search("search_id", number) for number in range(40)],
    "probe_searches": [_make_search("probe_id", number) for number in range(40)],
    "sql_requests": [
        {"sql_id": 1, "sql_text": None},
        {"sql_id": 2, "sql_text": "SELECT 1"},
    ],
    "text_model": [
        {"piece": piece, "vector": [float(n % 5 - 2), float(n % 3), float(n % 7 + 1)]}
        for n, piece in enumerate(
            "[UNK] disk full a d e f l ##a ##d ##e ##f ##i ##l ##o".split()
        )
    ],
    "documents": [{"doc_id": n, "text": text} for n, text in enumerate(_TEXTS)],
    "conversations": _add_duplicates(_TURNS),
}
