"""Tests for the log loading, reporting and forecasting jobs."""

import logging
from datetime import date, datetime, timedelta

import pytest

from lectern.logs import duckdb_sql, jobs, loading
from lectern.sources.inputs import Inputs, read_table
from lectern.sources.stored import TableSet
from tests.odd_tables import LOG_RECORDS
from tests.support import (
    query_duckdb,
    assert_matches_sql,
    assert_rows_equal,
    sample_data_path,
    collect_tuples,
    write_tables,
)

START = date(2023, 12, 4)


def test_month_reports_from_two_column_csv_log(spark, tmp_path):
    lines = ["level,datetime", "WARN,2019-11-30 08:00:00", "WARN,2020-11-2 09:10:11"]
    lines += ["INFO,2020-5-17 10:00:00", "WARN,never"]
    (tmp_path / "log.txt").write_text("\n".join(lines))
    inputs = Inputs(files={"log_records": str(tmp_path / "log.txt")})
    expected = [(1, "WARN", None, 1), (2, "INFO", "May", 1), (3, "WARN", "November", 2)]
    assert_rows_equal(jobs.log_month_report(spark, inputs), expected, ordered=True)

    pivot_df = jobs.log_month_pivot(spark, inputs, only_months_present=True)
    assert pivot_df.columns == ["level", "may", "november", "undated"]
    assert_rows_equal(pivot_df, [("INFO", 1, None, None), ("WARN", None, 2, 1)])


def test_schema_violations_are_logged_and_excluded_from_sql_view(spark, odd, caplog):
    invalid_count = sum(None in row[2:4] for row in LOG_RECORDS)
    with caplog.at_level(logging.INFO, "lectern"):
        jobs.log_month_totals_sql(spark, odd)
    assert f"broken_rows={invalid_count}" in caplog.text
    assert collect_tuples(spark.sql("SELECT count(*) FROM log_data")) == [
        (len(LOG_RECORDS) - invalid_count,)
    ]


def test_load_is_idempotent(spark, odd, tmp_path):
    for _ in range(2):
        summary_df = jobs.log_load_by_month(spark, odd, str(tmp_path))
    assert_matches_sql(summary_df, duckdb_sql.LOAD_SUMMARY, odd)
    loaded_df = TableSet(spark, str(tmp_path)).read("records")
    quarantined_rows = collect_tuples(TableSet(spark, str(tmp_path)).read("quarantine"))
    stored_ids = [row[0] for row in (*collect_tuples(loaded_df), *quarantined_rows)]
    assert sorted(stored_ids) == sorted({row[0] for row in LOG_RECORDS})
    assert {row[:-1] for row in quarantined_rows} <= set(LOG_RECORDS)
    assert ("logged_at", "timestamp_ntz") in loaded_df.dtypes
    assert list(tmp_path.glob("v*/records/month_start=2021-03-01/*.parquet"))


def test_invalid_raw_records_are_quarantined_unchanged(spark, tmp_path):
    lines = ["record_id,source,level,datetime,received_at", "r1,api,WARN,never,soon"]
    lines += [
        "r2,api,WARN,never,soon",
        "r3,api,INFO,2022-3-7 09:15:02,2022-03-07 09:15:03",
    ] * 2
    (tmp_path / "log_records.csv").write_text("\n".join(lines))
    jobs.log_load_by_month(spark, str(tmp_path), str(tmp_path / "loaded"))
    tables = TableSet(spark, str(tmp_path / "loaded"))
    logged_at = datetime(2022, 3, 7, 9, 15, 2)
    invalid_rows = [
        (record_id, "api", "WARN", "never", "soon", "bad_time")
        for record_id in ("r1", "r2")
    ]
    assert_rows_equal(tables.read("quarantine"), invalid_rows)
    valid_row = (
        "r3",
        "api",
        "INFO",
        logged_at + timedelta(seconds=1),
        logged_at,
        date(2022, 3, 1),
    )
    assert_rows_equal(tables.read("records"), [valid_row])


def test_merge_adds_new_records_to_existing_yearly_batch(spark, tmp_path):
    def make_record(record_id, received_at):
        return record_id, "api", "WARN", "2022-12-31 23:00:00", received_at

    records = [
        make_record(1, datetime(2022, 12, 31)),
        make_record(5, datetime(2023, 1, 1)),
    ]
    for new_records in ([], [make_record(3, datetime(2023, 2, 2)), records[1]], []):
        records += new_records
        data_dir = write_tables(tmp_path, log_records=records)
        merged_df = jobs.log_month_counts_merge(
            spark, data_dir, str(tmp_path / "counts")
        )
    assert_rows_equal(
        merged_df, [("WARN", date(2022, 12, 1), 3, 2, datetime(2023, 2, 2))]
    )
    assert len(list(tmp_path.glob("counts/v*"))) == 3


def test_merge_resumes_and_applies_each_batch_once(spark, odd, tmp_path):
    counts_table = loading.MonthlyCountsTable(spark, str(tmp_path))
    batch_name, batch_df = next(
        loading.iter_yearly_batches(read_table(spark, odd, "log_records"))
    )
    assert counts_table.merge(batch_df, batch_name)
    assert not counts_table.merge(batch_df, batch_name)
    (tmp_path / "v000002-received-2022").mkdir()
    merged_df = jobs.log_month_counts_merge(spark, odd, str(tmp_path))
    assert_matches_sql(merged_df, duckdb_sql.MERGED_MONTH_COUNTS, odd)
    assert len(list(tmp_path.glob("v*-received-2021"))) == 1


@pytest.mark.parametrize(
    ("scale", "ratio"), [("sf0.001", 1.5), ("sf0.01", 1.5), ("sf0.1", 0.4)]
)
def test_forecast_error_relative_to_yearly_mean_baseline(spark, scale, ratio):
    data_dir = sample_data_path(scale)
    daily_counts = {
        row[0]: row[1]
        for row in collect_tuples(query_duckdb(duckdb_sql.DAILY_ERROR_RATE, data_dir))
    }
    baseline = (
        sum(daily_counts.get(START - timedelta(n), 0) for n in range(1, 365)) / 364
    )
    days = [START + timedelta(n) for n in range(28)]
    rows = sorted(collect_tuples(jobs.log_volume_forecast(spark, data_dir)))
    assert [row[:2] for row in rows] == [
        (day, daily_counts.get(day, 0)) for day in days
    ]
    error = sum(abs(forecast - actual) for _, actual, forecast in rows)
    assert error <= ratio * sum(abs(baseline - actual) for _, actual, _ in rows)


@pytest.mark.parametrize("history_days", [0, 1, 3, 30, 600, 1500])
def test_forecast_extrapolates_constant_history_and_ignores_holdout(
    spark, tmp_path, history_days
):
    offsets = [*range(-history_days, 0)] * 2 + [0] * 500
    times = [f"{START + timedelta(offset)} 00:00:00" for offset in offsets]
    records = [
        (n, None, None, time, datetime(2024, 1, 1)) for n, time in enumerate(times)
    ]
    rows = collect_tuples(
        jobs.log_volume_forecast(spark, write_tables(tmp_path, log_records=records * 2))
    )
    assert [row[2] for row in rows] == pytest.approx(
        [2 if history_days else 0] * 28, abs=0.01
    )


def test_forecast_is_robust_to_single_volume_spike(spark, tmp_path):
    offsets = [*range(-600, 0)] * 5 + [-400] * 2000
    times = [f"{START + timedelta(offset)} 00:00:00" for offset in offsets]
    records = [
        (n, None, None, time, datetime(2024, 1, 1)) for n, time in enumerate(times)
    ]
    rows = collect_tuples(
        jobs.log_volume_forecast(spark, write_tables(tmp_path, log_records=records))
    )
    assert [row[2] for row in rows] == pytest.approx([5] * 28, abs=0.25)


def run_forecast(spark, data_dir, offsets):
    times = [f"{START + timedelta(offset)} 00:00:00" for offset in offsets]
    records = [
        (n, None, None, time, datetime(2024, 1, 1)) for n, time in enumerate(times)
    ]
    rows = collect_tuples(
        jobs.log_volume_forecast(spark, write_tables(data_dir, log_records=records))
    )
    return [forecast for _, _, forecast in sorted(rows)]


def test_forecast_uses_weekly_seasonality_older_than_three_years(spark, tmp_path):
    forecast = run_forecast(
        spark, tmp_path, [*range(-2100, 0)] * 2 + [*range(-2100, -1100, 7)]
    )
    assert forecast[0] > 1.08 * max(forecast[1:7])


def test_forecast_ignores_epoch_timestamps_and_future_records(spark, tmp_path):
    history = [*range(-200, -2)] * 5 + [(date(1970, 1, 1) - START).days] * 20
    forecast = run_forecast(spark, tmp_path / "before", history)
    assert forecast == pytest.approx([5] * 28, rel=0.15)
    assert run_forecast(spark, tmp_path / "after", [*history, 3, 90]) == pytest.approx(
        forecast
    )


def test_logging_gap_must_exceed_absolute_and_per_source_thresholds(spark, tmp_path):
    def make_timestamp(minute):
        return datetime(2021, 3, 14) + timedelta(minutes=minute)

    minutes = {
        "steady": [*range(100), 200],
        "brief": [*range(100), 159],
        "rare": [0, 500, 1000],
    }
    arrivals = [(source, minute) for source in minutes for minute in minutes[source]]
    records = [
        (n, source, None, None, make_timestamp(minute))
        for n, (source, minute) in enumerate(arrivals)
    ]
    gaps_df = jobs.log_source_silences(
        spark, write_tables(tmp_path, log_records=records * 2)
    )
    assert_rows_equal(
        gaps_df, [("steady", make_timestamp(99), make_timestamp(200), 6060.0, 120.0)]
    )
