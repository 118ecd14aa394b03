"""Test correctness and row replication of the exact edit-distance search over short lines."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lectern.llm import edit_distance, lines
from tests.llm.corpora import find_connected_components
from tests.support import create_df, collect_tuples


@settings(deadline=None)
@given(st.lists(st.text("abé中", max_size=64), max_size=5))
def test_batched_edit_distances_match_scalar_implementation(texts):
    texts = [*texts, "ab" * 32, "ba" * 40]
    pairs = list(product(range(len(texts) - 1), range(len(texts))))
    code_points = np.array(list(map(ord, "".join(texts))))
    offsets = np.cumsum([0, *map(len, texts)])
    actual = edit_distance.edit_distances(code_points, offsets, *np.array(pairs).T)
    assert actual.tolist() == [
        edit_distance.edit_distance(texts[a], texts[b]) for a, b in pairs
    ]


@pytest.mark.parametrize("tile_lines", [8, 2])
def test_large_bucket_search_is_exact_with_bounded_replication_per_pass(
    spark, monkeypatch, tile_lines
):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abc", k=rng.randint(9, 12))) for _ in range(400)]
    rows = [((n, 0, 0), 7, n % 8 > 0, text) for n, text in enumerate(texts)]
    bucketed_df = create_df(
        spark,
        f"first {lines._LOCATION_TYPE}, bucket long, at_home boolean, line string",
        rows,
    )
    row_counts = []
    original_map_in_arrow = type(bucketed_df).mapInArrow

    def spy_map_in_arrow(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_map_in_arrow(tiles_df, *args)

    monkeypatch.setattr(lines, "_TILE_LINES", tile_lines)
    monkeypatch.setattr(type(bucketed_df), "mapInArrow", spy_map_in_arrow)
    actual = collect_tuples(
        lines._compute_short_line_links(bucketed_df, 0.8).select(
            "first.rank", "root.rank"
        )
    )
    expected = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(texts), 2)
        if (a % 8 or b % 8)
        and 5 * edit_distance.edit_distance(left, right) <= max(len(left), len(right))
    ]
    assert len(expected) > 100 and find_connected_components(
        400, actual
    ) == find_connected_components(400, expected)
    assert max(row_counts) <= 5 * len(texts)
