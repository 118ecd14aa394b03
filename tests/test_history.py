"""Test version history for exam attempts with too many records for a single task."""

import random
from itertools import groupby

from lectern.exams import history
from tests.support import assert_rows_equal, create_df, largest_task_share

SCHEMA = """result_id long, file_id long, line_no int,
    student_id string, subject string, year string, score string, grade string"""


def test_partitions_stay_small_and_versions_span_partition_boundaries(
    spark, monkeypatch
):
    rng, rows, expected = random.Random(6), [], []
    for student_id, (num_records, change_prob) in enumerate(
        [(400, 0), (500, 0.02), (600, 0.7), *[(3, 0.5)] * 99]
    ):
        attempt_key, values, records = (
            (str(student_id), "Art", "2008"),
            (None, None),
            [],
        )
        for n in range(num_records):
            if rng.random() < change_prob:
                values = rng.choice(["61", "061", None]), rng.choice(["B", None])
            source = (
                (len(rows), None, None)
                if 3 * n < num_records
                else (None, n // 7, len(rows))
            )
            rows.append((*source, *attempt_key, *values))
            records.append((values, source[1]))
        runs = [list(run) for _, run in groupby(records, lambda record: record[0])]
        for n, run in enumerate(runs, 1):
            expected.append(
                (*attempt_key, n, *run[0][0], len(run), run[0][1], n == len(runs))
            )
    rng.shuffle(rows)
    monkeypatch.setattr(history, "_MAX_TASK_REPORTS", 100, raising=False)
    actual_df = history.versions(create_df(spark, SCHEMA, rows))
    assert_rows_equal(actual_df, expected)
    assert largest_task_share(actual_df) * len(expected) < 100
