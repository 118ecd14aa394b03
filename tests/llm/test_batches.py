"""Test the executor-side array helpers against pure Python reference implementations."""

from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lectern.llm.batches import Texts, slice_by_text_size, rebatch_by_group
from lectern.llm.hashing import rolling_hashes, rolling_minima
from lectern.llm.tiles import union_find
from tests.llm.corpora import find_connected_components


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), max_size=40), st.integers(1, 35))
def test_rolling_hashes_and_minima(values, width):
    windows = [
        values[start : start + width] for start in range(len(values) - width + 1)
    ]
    hashes = [
        sum(v * 31**power for power, v in enumerate(reversed(window))) % 2**32
        for window in windows
    ]
    assert rolling_hashes(np.array(values, np.uint32), width, 31).tolist() == hashes
    assert rolling_minima(np.array(values, np.uint32), width).tolist() == list(
        map(min, windows)
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 1))), st.integers(1, 5))
def test_groups_are_never_split_between_batches(keys, batch_size):
    table = pa.Table.from_pylist([{"a": a, "b": b} for a, b in sorted(keys)])
    group_sizes = [
        end - start
        for _, bounds in rebatch_by_group(table.to_batches(batch_size), "a", "b")
        for start, end in pairwise(bounds)
    ]
    assert group_sizes == [len(list(group)) for _, group in groupby(sorted(keys))]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_union_find(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert union_find(np.arange(30), left, right).tolist() == find_connected_components(
        30, edges
    )


def test_slice_by_text_size_does_not_split_texts():
    texts = ["é" * 100_000, None, "", "x" * 300_000, "short", None]
    slices = [
        Texts.of(batch["text"])
        for batch in slice_by_text_size([pa.record_batch({"text": texts})])
    ]
    actual = [
        chunk.data[start:end].tobytes()
        for chunk in slices
        for start, end in pairwise(chunk.bounds)
    ]
    assert len(slices) > 1 and actual == [(text or "").encode() for text in texts]
