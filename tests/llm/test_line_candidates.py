"""Test disk usage and correctness of the multi-pass line deduplication used on large corpora."""

import numpy as np

from lectern.llm import lines
from lectern.plans.sizes import Measured
from tests.llm.corpora import create_documents_df, replace_random_words, random_text
from tests.support import assert_rows_equal, create_df, collect_tuples


def test_candidate_search_removes_replicated_fingerprints_from_disk(spark, disk):
    hashes = np.random.default_rng(2).integers(
        1 << 16, size=(30_000, 12), dtype=np.uint16
    )
    hashes[1:200:2, 3:] = hashes[:200:2, 3:]
    df = create_df(
        spark, "first long, print binary", enumerate(map(np.ndarray.tobytes, hashes))
    )
    candidates_df = lines._find_candidates(
        Measured(df, len(hashes), hashes.nbytes, {}), 12, tile_prints=200
    )
    assert disk.now() < hashes.nbytes and disk.peak() < 16 * hashes.nbytes
    assert set(collect_tuples(candidates_df.select("first"))) == {
        (n,) for n in range(200)
    }


def test_multi_pass_search_finds_all_duplicate_lines(spark, monkeypatch):
    rows = [(n, f"{random_text(n, 30)}\n{random_text(~n, 3)}") for n in range(30)]
    rows += [
        (
            100 + n,
            f"{replace_random_words(random_text(n, 30), n)}\n{random_text(~n, 3)}x",
        )
        for n in range(30)
    ]
    monkeypatch.setattr(lines, "_LINES_PER_TURN", 100)
    actual = lines.find_duplicate_lines(create_documents_df(spark, rows)).drop(
        "variant"
    )
    assert_rows_equal(
        actual,
        [(100 + n, line_no, n, line_no) for n in range(30) for line_no in (0, 1)],
    )
