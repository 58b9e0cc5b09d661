"""End-to-end CLI tests, from loading tables to searching the knowledge base."""

import os

import pytest

from runlore.cli import STREAMS, main
from tests.support import data_dir, read_stored_rows


@pytest.fixture
def run(workspace, tmp_path):
    args_file = tmp_path / "workspace.args"
    root = os.path.relpath(f"{workspace.root}/with space%20")
    args_file.write_text(
        f"--root={root}\n--schema={workspace.schema}\n--chunk-size=400\n"
    )
    return lambda command, *args: main([command, f"@{args_file}", *args])


def test_end_to_end_from_ingestion_to_search(
    spark, run, workspace, awkward_dir, capsys, caplog
):
    assert run("refresh") == 1 and "jobs does not exist" in caplog.text
    assert run("load-jobs", f"{awkward_dir}/jobs.parquet") == 0
    assert run("import-runs", f"{awkward_dir}/job_runs.parquet") == 0
    assert run("merge-runs", f"{awkward_dir}/run_records.parquet") == 0
    assert (
        run("load-runs", f"{awkward_dir}/jobs.parquet") == 1
        and "record_id" in caplog.text
    )
    assert run("search", "disk") == 1 and "not ready" in caplog.text

    # Simulate a new process, which starts with an empty catalog.
    spark.sql(f"DROP TABLE {workspace.jobs.name}")
    assert run("refresh", "--as-of", "2025-07-01") == 1
    assert "2 file(s) could not be written" in caplog.text
    assert caplog.text.count("was not written") == 2
    assert run("search", "Daily Load/EU overview", "--hits", "1") == 0
    assert capsys.readouterr().out.startswith(
        "### daily load-eu (job_id=1, chunk=0, score="
    )

    assert run("sync", "--since", "1") == 0
    assert run("sql", "SELECT count(*) > 600 AS merged FROM job_runs") == 0
    assert "| true |" in capsys.readouterr().out
    assert run("sql", "DELETE FROM jobs") == 1
    assert run("ask", "Who owns daily_load?") == 0
    assert "- DAILY_LOAD (id 3, owner" in capsys.readouterr().out


@pytest.mark.parametrize("stream", STREAMS)
def test_streams_process_available_data_and_terminate(run, stream):
    data_path = data_dir("sf0.001")
    assert run("setup") == run("load-jobs", f"{data_path}/jobs.parquet") == 0
    assert run("follow", stream, "--data", data_path) == 0


def test_lists_queries_and_writes_query_output(spark, tmp_path, capsys):
    data_path = data_dir("sf0.001")
    output_path = f"{tmp_path}/result"
    assert main(["list"]) == 0 and "job_stats  " in capsys.readouterr().out
    assert (
        main(["query", "total_runs", "--data", data_path, "--output", output_path]) == 0
    )
    assert spark.read.parquet(output_path).first().total_runs == len(
        read_stored_rows(data_path, "job_runs")
    )
