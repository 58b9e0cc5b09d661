"""Test sketch estimates against exact results and predictions against baselines on holdout data."""

from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pytest

from runlore.operators import forecasts
from runlore.operators.causes import frequent_errors
from runlore.queries import endpoint, failures, predictions, runs
from tests.support import (
    BASE_TIME,
    assert_same_rows,
    at,
    data_dir,
    run_sql,
    read_stored_rows,
    table,
    collect_sorted_tuples,
)

BEFORE_JUNE = "start_time < '2025-06-01 00:00:00Z'"


@pytest.fixture(params=["typical", "awkward"])
def folder(request, awkward_dir):
    return data_dir("sf0.1") if request.param == "typical" else awkward_dir


def _query_rows(input_dir, sql):
    return [tuple(row.values()) for row in run_sql(input_dir, sql).to_pylist()]


def _assert_percentiles(estimated, exact, quantiles):
    values_by_key = dict(exact)
    assert {key for key, *_ in estimated} == set(values_by_key)
    for key, count, *estimates in estimated:
        values = sorted(values_by_key[key])
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip(quantiles, estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_duration_percentiles(spark, folder):
    exact_sql = """SELECT job_id, list(duration_seconds) FROM job_runs
        WHERE status = 'SUCCESS' AND duration_seconds IS NOT NULL GROUP BY 1"""
    estimated = collect_sorted_tuples(runs.duration_percentiles(spark, folder))
    _assert_percentiles(estimated, _query_rows(folder, exact_sql), (0.5, 0.9, 0.99))


def test_latency_percentiles(spark, folder):
    exact_sql = """SELECT coalesce(day, 'all'), list(ms) FROM (
            SELECT DISTINCT request_id, request_time::DATE::VARCHAR AS day, execution_duration_ms ms
            FROM request_log WHERE request_time IS NOT NULL AND ms IS NOT NULL)
        GROUP BY ROLLUP (day)"""
    estimated = collect_sorted_tuples(endpoint.latency_percentiles(spark, folder))
    _assert_percentiles(estimated, _query_rows(folder, exact_sql), (0.5, 0.95, 0.99))


def test_active_job_estimates_are_within_five_percent(spark, folder):
    exact_sql = """SELECT day, count(*) FILTER (age = 0), count(DISTINCT job_id) FILTER (age = 0),
            count(DISTINCT job_id) FILTER (age < 7), count(DISTINCT job_id)
        FROM (SELECT job_id, age, start_time::DATE + age::INT AS day
            FROM job_runs, range(30) t(age))
        WHERE day IS NOT NULL GROUP BY day HAVING min(age) = 0 ORDER BY day"""
    estimated = collect_sorted_tuples(runs.active_jobs_estimate(spark, folder))
    for actual, expected in zip(estimated, _query_rows(folder, exact_sql), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=1)


def _assert_frequent_items(estimated, exact_counts):
    total = sum(exact_counts.values())
    assert {m for m, n in exact_counts.items() if n >= 0.01 * total} <= {
        m for m, _, _ in estimated
    }
    for message, occurrences, total_errors in estimated:
        assert total_errors == total and exact_counts[message] >= 0.005 * total
        assert abs(occurrences - exact_counts[message]) <= 0.005 * total


def test_frequent_errors(spark, folder):
    exact_sql = "SELECT error_message, count(*) FROM job_runs WHERE error_message != '' GROUP BY 1"
    estimated = collect_sorted_tuples(failures.frequent_errors_estimate(spark, folder))
    _assert_frequent_items(estimated, dict(_query_rows(folder, exact_sql)))


def test_frequent_errors_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    message_expr = "CASE WHEN id % 100 = 0 THEN 'just' WHEN id % 202 = 1 THEN 'not' ELSE string(id) END"
    errors_df = spark.range(200_000).selectExpr(f"{message_expr} AS error_message")
    exact_counts = dict(errors_df.groupBy("error_message").count().collect())
    _assert_frequent_items(
        collect_sorted_tuples(frequent_errors(errors_df)), exact_counts
    )


def _roc_auc(labels, scores):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (~labels).sum())


def _join_with_actuals(predictions_df, input_dir, sql, key):
    joined = (
        predictions_df.toArrow()
        .to_pandas()
        .merge(run_sql(input_dir, sql).to_pandas(), "outer", key)
    )
    assert not joined.isna().any(axis=None)
    return joined


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_failure_prediction_outperforms_per_job_failure_rate(spark, scale):
    baseline_sql = f"""SELECT run_id, status != 'SUCCESS' AS failed, coalesce(
            avg(failed::INT) FILTER ({BEFORE_JUNE}) OVER (PARTITION BY job_id),
            avg(failed::INT) FILTER ({BEFORE_JUNE}) OVER ()) AS baseline
        FROM job_runs WHERE status IN ('SUCCESS', 'FAILED', 'TIMEDOUT') QUALIFY NOT {BEFORE_JUNE}"""
    predictions_df = predictions.predict_run_failure(spark, data_dir(scale))
    holdout = _join_with_actuals(
        predictions_df, data_dir(scale), baseline_sql, ["run_id", "failed"]
    )
    auc_scores = [
        _roc_auc(holdout.failed, holdout[c]) for c in ("probability", "baseline")
    ]
    brier_scores = [
        ((holdout[c] - holdout.failed) ** 2).mean() for c in ("probability", "baseline")
    ]
    assert holdout.probability.between(0, 1).all()
    assert auc_scores[0] > auc_scores[1] and brier_scores[0] < brier_scores[1]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_duration_prediction_is_as_accurate_as_exact_median_baseline(spark, scale):
    baseline_sql = f"""SELECT run_id, duration_seconds, coalesce(
            median(duration_seconds) FILTER ({BEFORE_JUNE}) OVER (PARTITION BY job_id),
            median(duration_seconds) FILTER ({BEFORE_JUNE}) OVER ()) AS baseline
        FROM job_runs WHERE status = 'SUCCESS' AND duration_seconds > 0 QUALIFY NOT {BEFORE_JUNE}"""
    predictions_df = predictions.predict_run_duration(spark, data_dir(scale))
    holdout = _join_with_actuals(
        predictions_df, data_dir(scale), baseline_sql, ["run_id", "duration_seconds"]
    )
    ratios = [
        holdout[c] / holdout.duration_seconds for c in ("predicted_seconds", "baseline")
    ]
    model_error, baseline_error = (np.abs(np.log(ratio)).mean() for ratio in ratios)
    assert model_error <= 1.02 * baseline_error


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_request_forecast_is_as_accurate_as_four_week_average(spark, scale):
    request_log = pd.DataFrame(
        read_stored_rows(data_dir(scale), "request_log")
    ).drop_duplicates("request_id")
    hourly_counts = request_log.request_time.dt.floor("h").value_counts()
    week = (
        predictions.forecast_hourly_requests(spark, data_dir(scale))
        .toArrow()
        .to_pandas()
    )
    assert list(week.hour) == [at(days=23, hours=hour) for hour in range(168)]
    actual, *prior_weeks = (
        hourly_counts.reindex(
            week.hour - pd.Timedelta(weeks=n), fill_value=0
        ).to_numpy()
        for n in range(5)
    )
    assert (week.requests == actual).all() and (week.forecast >= 0).all()
    model_mae, baseline_mae = (
        np.abs(predicted - actual).mean()
        for predicted in (week.forecast, np.mean(prior_weeks, 0))
    )
    assert model_mae <= 1.05 * baseline_mae


def test_forecast_preserves_weekly_spike():
    week = np.full(168, 50)
    week[40] = 5_000
    assert forecasts.forecast_next_week(np.tile(week, 9)) == pytest.approx(
        week, rel=0.1
    )


@pytest.mark.parametrize(
    ("levels", "following"),
    [
        ([0, 0, 0, 10, 11, 12, 13, 14, 15], 16),
        ([10, 10, 10, 10, 10, 20, 20, 20, 20], 20),
        ([10, 10, 10, 10, 10, 10, 10, 2, 10], 10),
    ],
    ids=["growth", "jump", "outage"],
)
def test_forecast_extrapolates_only_steady_growth(levels, following):
    hourly_counts = np.repeat(levels, 168)
    hourly_counts[0] += 1
    assert forecasts.forecast_next_week(hourly_counts) == pytest.approx(
        following, rel=0.02
    )


def test_forecast_uses_full_request_history(spark):
    timestamps = [at(weeks=-week, hours=0 if week > 12 else 5) for week in range(1, 21)]
    rows = [
        {"request_id": n, "request_time": ts} for n, ts in enumerate(timestamps * 10)
    ]
    forecast_df = forecasts.forecast_hourly_requests(
        table(spark, "request_log", rows), BASE_TIME
    )
    by_hour = dict(collect_sorted_tuples(forecast_df, "hour", "forecast"))
    assert 0 < by_hour[at()] < by_hour[at(hours=5)] and sum(
        by_hour.values()
    ) == pytest.approx(10)


def test_predictions_have_no_target_leakage(spark, awkward_dir):
    history = read_stored_rows(awkward_dir, "job_runs")
    jobs_df = table(spark, "jobs", read_stored_rows(awkward_dir, "jobs"))

    def make_runs_df(get_overrides):
        holdout = [
            run
            for run in history
            if run["start_time"] and run["start_time"] >= BASE_TIME
        ]
        return table(
            spark,
            "job_runs",
            [r | get_overrides(r) if r in holdout else r for r in history],
        )

    def predict_failures(get_overrides):
        return collect_sorted_tuples(
            forecasts.predict_run_failure(make_runs_df(get_overrides), BASE_TIME),
            "run_id",
            "probability",
        )

    def predict_durations(get_overrides):
        predictions_df = forecasts.predict_run_duration(
            jobs_df, make_runs_df(get_overrides), BASE_TIME
        )
        return collect_sorted_tuples(predictions_df, "run_id", "predicted_seconds")

    with_flipped_labels = predict_failures(
        lambda run: {"status": run["status"].replace("FAILED", "SUCCESS")}
    )
    assert_same_rows(with_flipped_labels, predict_failures(dict))
    with_scaled_durations = predict_durations(
        lambda run: {"duration_seconds": 3 * (run["duration_seconds"] or 0)}
    )
    assert_same_rows(with_scaled_durations, predict_durations(dict))


def test_jobs_without_history_get_predictions(spark):
    run = {
        "run_id": 1,
        "job_id": 5,
        "status": "SUCCESS",
        "duration_seconds": 9,
        "start_time": BASE_TIME,
    }
    runs_df = table(spark, "job_runs", [run])
    jobs_df = table(spark, "jobs", [])
    assert 0 < forecasts.predict_run_failure(runs_df, BASE_TIME).first().probability < 1
    assert (
        forecasts.predict_run_duration(jobs_df, runs_df, BASE_TIME)
        .first()
        .predicted_seconds
        > 0
    )
