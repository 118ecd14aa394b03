"""Test best-fit packing against a linear scan, and check that tokens round-trip."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from lectern.llm.jobs import best_fit_packing
from lectern.llm.packing import (
    SEQUENCE_COSTS,
    best_fit_decreasing,
    count_tokens,
    fill_sequences,
    plan_sequences,
)
from lectern.llm.tokens import Tokenizer
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, random_text
from tests.support import assert_rows_equal, read_table_rows, collect_tuples

COSTS = {8: 12.0, 16: 18.0, 32: 40.0}


def test_bins_open_at_lowest_cost_per_token_and_shrink_to_fit():
    assert best_fit_decreasing([20, 12, 9, 9, 7], COSTS) == [
        (32, [0, 1]),
        (16, [2, 4]),
        (16, [3]),
    ]
    assert best_fit_decreasing([7, 7, 7], COSTS) == [(16, [0, 1]), (8, [2])]
    assert best_fit_decreasing([9, 9, 9], {10: 10.0, 16: 12.0}) == [
        (10, [0]),
        (10, [1]),
        (10, [2]),
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 32)))
def test_best_fit_matches_linear_scan(sizes):
    bins, remaining_size = [], sum(sizes)
    for size in sorted(sizes, reverse=True):
        if not any(capacity - sum(items) >= size for capacity, items in bins):
            capacities = [capacity for capacity in COSTS if capacity >= size]
            bins.append(
                (
                    min(
                        capacities,
                        key=lambda cap: COSTS[cap] / min(cap, remaining_size),
                    ),
                    [],
                )
            )
        free_space = [
            (capacity - sum(items), n) for n, (capacity, items) in enumerate(bins)
        ]
        bins[min(entry for entry in free_space if entry[0] >= size)[1]][1].append(size)
        remaining_size -= size
    expected = [
        (min(cap for cap in COSTS if cap >= sum(items)), items) for _, items in bins
    ]
    actual = best_fit_decreasing(sizes, COSTS)
    assert [
        (capacity, [sizes[n] for n in indices]) for capacity, indices in actual
    ] == expected


def test_all_tokens_round_trip_through_packed_sequences(spark):
    rng = random.Random(1)
    costs = {64: 80.0, 256: 280.0, 1024: 1200.0}
    rows = [
        (n, random_text(n, rng.randint(1, 150))) for n in range(200)
    ] + EDGE_CASE_ROWS
    rows += [
        (300, "<|endoftext|>"),
        (301, "x" * 300_000),
        (302, " " * 1_200_000 + "end"),
    ]
    docs = create_documents_df(spark, rows)
    tokenizer = Tokenizer.load(spark)
    plan = plan_sequences(count_tokens(docs, tokenizer), costs, shard_pieces=100)
    chunk_counts = Counter()
    for _, capacity, tokens, doc_ids, offsets in collect_tuples(
        fill_sequences(docs, plan, tokenizer)
    ):
        assert capacity == min(cap for cap in costs if cap >= len(tokens))
        for doc_id, (start, end) in zip(
            doc_ids, pairwise([*offsets, len(tokens)]), strict=True
        ):
            chunk_counts[doc_id, tuple(tokens[start:end])] += 1
    encode = tokenizer.encoder()
    assert chunk_counts == Counter(
        (doc_id, tuple(tokens[start : start + 1024]))
        for doc_id, tokens in ((doc_id, encode(text)) for doc_id, text in rows)
        for start in range(0, len(tokens), 1024)
    )
    reordered = count_tokens(
        create_documents_df(spark, rows[::-1]).coalesce(1), tokenizer
    )
    assert_rows_equal(
        plan_sequences(reordered, costs, shard_pieces=100), collect_tuples(plan)
    )


def test_job_packs_sample_with_high_utilisation(spark, sample):
    plan = best_fit_packing(spark, sample).collect()
    sequences = defaultdict(list)
    assert {(row.doc_id,) for row in plan} == set(
        read_table_rows(sample, "documents", "doc_id")
    )
    for row in sorted(plan, key=lambda row: row.offset):
        sequences[row.sequence_id, row.capacity, row.used].append(row)
    for (_, capacity, used), rows in sequences.items():
        offsets = list(accumulate((row.n_tokens for row in rows), initial=0))
        assert offsets == [*(row.offset for row in rows), used]
        assert used <= capacity and capacity in SEQUENCE_COSTS
    ids, capacities, used = zip(*sequences)
    assert len(set(ids)) == len(ids) and sum(used) / sum(capacities) > 0.99
