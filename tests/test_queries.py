"""Test each built-in query against its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from runlore.cli import discover_queries
from runlore.errors import MissingInputError
from tests.support import assert_matches_sql, data_dir

QUERIES = discover_queries()


def _get_reference_sql(query_name: str) -> str | None:
    module = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module), query_name.upper(), None)
        if find_spec(module)
        else None
    )


REFERENCE_SQL = {name: sql for name in QUERIES if (sql := _get_reference_sql(name))}

# Force the large-data execution paths on small tables, and use a non-UTC session time zone.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 16,
    "spark.sql.session.timeZone": "Asia/Kolkata",
}

CASES = [
    *((dataset, name) for dataset in ("typical", "awkward") for name in REFERENCE_SQL),
    *(("empty", name) for name in QUERIES),
]


@pytest.fixture(scope="module")
def checks(request, spark, awkward_dir, empty_dir):
    """Run the selected cases concurrently, since a single case would leave most cores idle."""
    input_dirs = {
        "typical": data_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(key, value)

    def check_query(dataset, name):
        result_df = QUERIES[name](
            large_data_session if dataset == "awkward" else spark, input_dirs[dataset]
        )
        if name in REFERENCE_SQL:
            assert_matches_sql(result_df, input_dirs[dataset], REFERENCE_SQL[name])
        else:
            assert len(result_df.collect()) == (
                168 if name == "forecast_hourly_requests" else 0
            )

    items = [item for item in request.session.items if item.function is test_query]
    cases = [item.callspec.params["case"] for item in items]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(check_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(checks, case):
    checks[case].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - {"hourly_requests"}))
def test_missing_table_error_includes_file_name(spark, tmp_path, name):
    with pytest.raises(MissingInputError, match=r"\.parquet does not exist"):
        QUERIES[name](spark, str(tmp_path))


def test_missing_request_log_is_logged_and_returns_empty_result(
    spark, tmp_path, caplog
):
    result_df = QUERIES["hourly_requests"](spark, str(tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["hour", "requests", "avg_latency_ms"],
        0,
    )
    assert "no request log yet" in caplog.text
