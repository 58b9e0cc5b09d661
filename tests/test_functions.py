"""Test edge cases of the column functions."""

from collections.abc import Callable

import pytest
from pyspark.sql import Column

from runlore.frames import create_local_dataframe
from runlore.functions import display, file_names, tags
from runlore.functions.columns import sql_string_literal
from runlore.functions.vectors import is_valid_vector
from runlore.operators.run_stats import success_rate
from tests.support import at, records


@pytest.fixture
def check(spark):
    def assert_cases(
        column_fn: Callable[[str], Column], data_type: str, cases: list[tuple]
    ) -> None:
        input_df = create_local_dataframe(
            spark, [(value,) for value, _ in cases], f"value {data_type}"
        )
        actual = records(input_df.select(column_fn("value").alias("result")))
        assert [row["result"] for row in actual] == [expected for _, expected in cases]

    return assert_cases


def test_format_duration(check):
    cases = {
        None: "N/A",
        0: "0s",
        59.9: "59s",
        60: "1m 0s",
        3600: "1h 0m 0s",
        90061: "25h 1m 1s",
    }
    negative_cases = {-74: "-1h 58m 46s", -3600: "-1h 0m 0s"}
    check(display.format_duration, "double", [*cases.items(), *negative_cases.items()])


def test_format_timestamp_truncates_to_minute(check):
    cases = [(None, "N/A"), (at(seconds=-0.1), "2025-05-31 23:59 UTC")]
    check(display.format_timestamp, "timestamp", cases)


def test_status_labels(check):
    cases = {"TIMEDOUT": "⏱️ TIMEDOUT", "failed": "❓ failed", None: "❓ N/A"}
    check(display.status_label, "string", list(cases.items()))


def test_or_default_replaces_null_and_empty_but_not_whitespace(check):
    check(display.or_default, "string", [(None, "N/A"), ("", "N/A"), (" ", " ")])


def test_render_tags_requires_single_strict_json_object(check):
    invalid_tags = [
        *(
            None,
            "",
            "{}",
            "[1]",
            '[{"a":1}]',
            '"a"',
            "{broken",
            "{a:1}",
            "{'a':1}",
            '{"a":1,}',
        ),
        *(
            '{"a":NaN}',
            '{"a":01}',
            '{"a":1}}',
            '{"a":1}]',
            '{"a":1},{"b":2}',
            '{"a":1},0]',
        ),
    ]
    valid_cases = {
        ' {"b": 1, "a": null, "b": "\\u00fc"} ': "`b:ü`, `a:null`",
        '{"a": {"x": [1, true]}, "%s": 1.5}': '`a:{"x":[1,true]}`, `%s:1.5`',
    }
    check(
        tags.render_tags,
        "string",
        [*((t, "—") for t in invalid_tags), *valid_cases.items()],
    )


def test_get_string_tag_requires_json_string_value(check):
    cases = {
        '{"t": "2"}': "2",
        '{"t": 2}': None,
        '{"t": 2, "t": "x"}': "x",
        '{"o": {"t": ""}}': None,
    }
    check(lambda value: tags.get_string_tag(value, "t"), "string", list(cases.items()))


def test_page_file_name_round_trips_job_id_but_not_job_name(spark, check):
    job_df = create_local_dataframe(
        spark, [("Daily Load/EU", 7)], "name string, id bigint"
    )
    assert (
        job_df.select(file_names.page_file_name("name", "id")).first()[0]
        == "daily_load-eu__7.md"
    )
    names = [
        "daily_load-eu__7.md",
        "a__2__3.md",
        "my_notes.md",
        "a__1.md\n",
        f"a__{'9' * 19}.md",
    ]
    check(file_names.page_job_id, "string", list(zip(names, [7, 3, None, None, None])))
    display_names = ["daily load-eu", "a  2", "my notes.md", "a  1.md\n", "a"]
    check(file_names.page_job_name, "string", list(zip(names, display_names)))


def test_is_valid_vector(check):
    non_finite_vectors = [
        [1.0, value] for value in (None, float("nan"), float("inf"), float("-inf"))
    ]
    invalid_vectors = [None, [], [1.0], [1.0] * 3, [0.0, -0.0], *non_finite_vectors]
    cases = [([0.0, -1e-30], True), *((vector, False) for vector in invalid_vectors)]
    check(lambda value: is_valid_vector(value, 2), "array<float>", cases)


def test_success_rate_divides_before_multiplying(spark):
    counts_df = create_local_dataframe(
        spark, [(23, 80), (0, 0)], "success_count bigint, total_runs bigint"
    )
    assert [rate for (rate,) in counts_df.select(success_rate()).collect()] == [
        28.7,
        None,
    ]


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", "line\nbreak", "${spark.master}"]
)
def test_sql_string_literal_round_trips_special_characters(spark, value):
    assert spark.sql(f"SELECT {sql_string_literal(value)}").first()[0] == value


def test_parse_tags_preserves_numeric_precision(spark):
    values = {
        "a": "1e999",
        "b": "[-0.12345678901234567890123,2]",
        "c": '"1e999 \\" 1e999"',
    }
    tags_json = (
        "{" + ", ".join(f'"{key}": {value}' for key, value in values.items()) + "}"
    )
    parsed_df = create_local_dataframe(spark, [(tags_json,)], "tags string").select(
        tags.parse_tags("tags")
    )
    assert dict(parsed_df.first()[0]) == values | {"c": '1e999 " 1e999'}
