"""Streams end with the batch answer, however their input is split, ordered or interrupted."""

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from lectern.sources import filesystem
from lectern.sources.inputs import Inputs, MissingColumnError
from lectern.streaming import bursts, duckdb_sql, jobs, totals
from lectern.streaming.runner import read_stream
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    write_rows,
    write_tables,
)

STREAMS = {
    jobs.stream_message_level_counts: ("log_messages", duckdb_sql.MESSAGE_LEVEL_COUNTS),
    jobs.stream_log_hourly_counts: ("log_records", duckdb_sql.HOURLY_COUNTS),
    jobs.stream_log_first_delivery: ("log_records", duckdb_sql.FIRST_DELIVERIES),
    jobs.stream_error_bursts: ("log_records", duckdb_sql.ERROR_BURSTS),
    jobs.stream_subtitle_keywords: ("subtitle_lines", duckdb_sql.TOP_KEYWORDS),
    jobs.stream_exam_upload_stats: ("exam_uploads", duckdb_sql.UPLOAD_STATISTICS),
    jobs.stream_visit_totals: ("site_visits", duckdb_sql.VISIT_TOTALS),
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stops_just_before_and_just_after_a_commit(spark, tmp_path, monkeypatch, job):
    table, sql = STREAMS[job]
    fixed = {name: EDGE_CASE_TABLES[name] for name in ("boring_words", "site_users")}
    data = write_tables(tmp_path, **fixed)
    output = str(tmp_path / "output")
    rows = random.Random(8).sample(
        EDGE_CASE_TABLES[table], len(EDGE_CASE_TABLES[table])
    )
    commit = filesystem.touch

    def arrive(part):
        write_rows(
            tmp_path / f"{table}.parquet" / f"{part}.parquet", table, rows[part::3]
        )

    def stop_before(session, marker):
        raise OSError("stopped on purpose")

    def stop_after(session, marker):
        commit(session, marker)
        if "batch-1" in marker:
            raise OSError("stopped on purpose")

    for part, stop in enumerate([stop_before, stop_after]):
        arrive(part)
        with monkeypatch.context() as patch:
            patch.setattr(filesystem, "touch", stop)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                job(spark, data, output)
    arrive(2)
    assert_matches_sql(job(spark, data, output), sql, data)


def test_a_late_error_unites_two_bursts_in_a_running_stream(spark, tmp_path):
    def at(minute):
        return datetime(2022, 1, 1, minute // 60, minute % 60)

    def arrive(name, *minutes):
        records = [
            (minute, "api", "ERROR", str(at(minute)), at(0)) for minute in minutes
        ]
        hidden = tmp_path / "log_records.parquet" / f"_{name}"
        write_rows(hidden, "log_records", records)
        hidden.rename(hidden.with_name(f"{name}.parquet"))

    arrive("first", 53, 54, 55, 65, 66, 67, 200, 201)
    records = read_stream(spark, str(tmp_path), "log_records")
    live = bursts.live_error_bursts(records, str(tmp_path / "output"), 300, 3)
    query = live.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert_rows_equal(
            live.read(), [("api", at(53), at(55), 3, 0), ("api", at(65), at(67), 3, 0)]
        )
        arrive("late", 60, 201, 199)
        query.processAllAvailable()
        assert_rows_equal(
            live.read(),
            [("api", at(53), at(67), 7, 0), ("api", at(199), at(201), 3, 0)],
        )
    finally:
        query.stop()


def test_a_batch_touches_only_its_own_period_and_bursts_cross_periods(spark, tmp_path):
    def arrive(name, *times):
        records = [
            (int(time.timestamp()), "api", "ERROR", str(time), time) for time in times
        ]
        write_rows(
            tmp_path / "log_records.parquet" / f"{name}.parquet", "log_records", records
        )
        stream = read_stream(spark, str(tmp_path), "log_records")
        live = bursts.live_error_bursts(
            stream, str(tmp_path / "output"), 300, 3, period_days=1
        )
        live.start().awaitTermination()
        return live

    late = datetime(1970, 1, 10, 23, 59)
    midnight = datetime(1970, 1, 11)
    arrive(
        "first", *[datetime(1970, 1, day, 12) for day in range(1, 21)], late, midnight
    )
    # The other days' files are spoilt on purpose for a while; reading any would fail the batch.
    files = tmp_path.glob("output/*/v*/period=*/tier=*/*.parquet")
    others = {
        file: file.read_bytes() for file in files if "period=10" not in file.parts
    }
    for file in others:
        file.write_bytes(b"not Parquet")
    live = arrive("second", midnight, midnight.replace(minute=5))
    for file, content in others.items():
        file.write_bytes(content)
    assert len(others) == 2 * 19
    written = [each.name for each in tmp_path.glob("output/*/v*-batch-1/period=*")]
    assert written == ["period=10"] * 2
    assert_rows_equal(live.read(), [("api", late, midnight.replace(minute=5), 3, 0)])


def test_a_word_enters_the_ranking_with_counts_from_earlier_batches(spark, tmp_path):
    arriving = tmp_path / "subtitle_lines.txt"
    arriving.mkdir()
    data = write_tables(tmp_path, boring_words=[])
    output = str(tmp_path / "output")
    for name, speech, leader in (
        ("a.srt", "fast fast fast slow slow", (1, "fast", 3)),
        ("b.srt", "other", (1, "fast", 3)),
        ("c.srt", "slow slow", (1, "slow", 4)),
    ):
        (arriving / name).write_text(speech)
        assert_rows_equal(
            jobs.stream_subtitle_keywords(spark, data, output, limit=1), [leader]
        )


def test_each_batch_of_raw_csv_files_is_published(spark, tmp_path):
    header = "record_id,source,level,datetime,received_at\n"
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(
            header + "1,api,WARN,2022-1-1 05:59:59,\n"
        )
    inputs = Inputs(files={"log_records": str(tmp_path / "*.csv")})
    records = read_stream(spark, inputs, "log_records", files_per_batch=1)
    live = totals.live_hourly_counts(records, str(tmp_path / "output"))
    assert_rows_equal(live.catch_up(), [(datetime(2022, 1, 1, 5), "WARN", 2)])
    assert [version.label for version in live.versions.committed()] == [
        "batch-0",
        "batch-1",
    ]


def test_a_stream_names_the_columns_that_raw_text_cannot_bring(spark, tmp_path):
    (tmp_path / "log_messages.txt").write_text("WARN: text\n")
    with pytest.raises(MissingColumnError, match="message_id"):
        read_stream(spark, str(tmp_path), "log_messages")


def test_raw_upload_files_lose_their_header(spark, tmp_path):
    (tmp_path / "upload.csv").write_text(
        "student_id,subject,year,score,grade\n1,Art,2004,60,C\n"
    )
    inputs = Inputs(files={"exam_uploads": str(tmp_path)})
    assert_rows_equal(
        jobs.stream_exam_upload_stats(spark, inputs), [("Art", 1, 1, 60, 60, 60.0)]
    )
