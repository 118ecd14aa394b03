"""Pack documents into training sequences of several allowed lengths using best-fit decreasing."""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.batches import Batches, append_columns, slice_by_text_size
from lectern.llm.documents import KEY_COLUMNS, KEY_SCHEMA, to_valid_utf8_rows
from lectern.llm.tokens import Tokenizer
from lectern.operators.joins import lookup_join
from lectern.plans.lineage import settle
from lectern.plans.sizes import materialize_with_stats

# Training cost per sequence length, in tokens: a fixed overhead, a linear term for the tokens
# themselves, and a quadratic term for attention.
SEQUENCE_COSTS = {
    length: 64 + length + length**2 / 65536 for length in (512, 1024, 2048, 4096, 8192)
}

_PIECE_SCHEMA = f"{KEY_SCHEMA}, doc_id long, copy long, token_start long, n_tokens long"
_PLACEMENT_SCHEMA = "sequence_id long, capacity long, used long, offset long"


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's key, ``doc_id`` and ``n_tokens``.

    Null or empty text counts only the end token.
    """
    count_batches = partial(_count_batch_tokens, tokenizer=tokenizer)
    return to_valid_utf8_rows(docs).mapInArrow(
        count_batches, f"{KEY_SCHEMA}, doc_id long, n_tokens long"
    )


def plan_sequences(
    token_counts: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_pieces: int = 2048,
) -> DataFrame:
    """Build a packing plan from :func:`count_tokens` output, with one row per document piece.

    ``costs`` maps each allowed sequence length to its cost. A document is split only if it
    exceeds the maximum length, into maximum-length pieces and a remainder. A piece covers
    ``n_tokens`` tokens from ``token_start`` and is placed at ``offset`` in ``sequence_id``. That
    sequence has ``used`` tokens out of its ``capacity``; the rest is padding.

    Pieces are hash-partitioned into representative shards of about ``shard_pieces`` each, which
    are packed by :func:`best_fit_decreasing`. The plan is independent of row order. Every token
    is placed exactly once: duplicate rows are packed once per ``copy``, even with a null id.
    """
    if not costs or min(costs) < 1:
        raise ValueError("Give at least one permitted length, and only positive ones.")
    max_length = max(costs)
    documents = materialize_with_stats(
        token_counts.groupBy(*KEY_COLUMNS, "doc_id", "n_tokens").count(),
        settle,
        pieces=F.sum(F.col("count") * F.ceil(F.col("n_tokens") / max_length)),
    )
    num_shards = max(1, math.ceil((documents.totals["pieces"] or 0) / shard_pieces))
    token_starts = F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(max_length))
    pieces = (
        documents.rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
        .withColumn("token_start", F.explode(token_starts))
        .withColumn(
            "n_tokens",
            F.least(F.col("n_tokens") - F.col("token_start"), F.lit(max_length)),
        )
        .withColumn(
            "shard",
            F.pmod(F.xxhash64(*KEY_COLUMNS, "copy", "token_start"), F.lit(num_shards)),
        )
        .select(*KEY_COLUMNS, "doc_id", "copy", "token_start", "n_tokens", "shard")
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, costs, num_shards)

    return pieces.groupBy("shard").applyInArrow(
        pack_shard, f"{_PIECE_SCHEMA}, {_PLACEMENT_SCHEMA}"
    )


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Pack items of the given sizes and return ``(capacity, item_indices)`` for each bin.

    Items are placed largest first, each in the open bin with the tightest fit. If none fits, a
    new bin is opened with the capacity that has the lowest cost per token it could still be
    filled with. Finally, each bin shrinks to the cheapest capacity that holds its items. Ties
    are broken by earlier item, earlier bin and smaller capacity.
    """
    capacities = sorted(costs)
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)
    for index in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        size = sizes[index]
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit_index)
        else:
            unit_costs = {
                cap: costs[cap] / min(cap, remaining_tokens)
                for cap in capacities
                if cap >= size
            }
            free_space = min(unit_costs, key=unit_costs.get)
            bin_index = len(bins)
            bins.append([])
        bins[bin_index].append(index)
        insort(open_bins, (free_space - size, bin_index))
        remaining_tokens -= size

    def get_cheapest_capacity(item_indices: list[int]) -> int:
        used = sum(sizes[index] for index in item_indices)
        return min(capacities[bisect_left(capacities, used) :], key=costs.get)

    return [
        (get_cheapest_capacity(item_indices), item_indices) for item_indices in bins
    ]


def fill_sequences(docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply a packing plan, returning each ``sequence_id``, ``capacity`` and unpadded ``tokens``.

    ``doc_ids`` and ``offsets`` mark where each piece starts, for building attention masks.
    """
    plan = settle(plan)
    token_range = F.struct("token_start", "n_tokens")
    doc_ranges = plan.groupBy(*KEY_COLUMNS).agg(
        F.collect_set(token_range).alias("cuts")
    )
    texts = lookup_join(
        to_valid_utf8_rows(docs).drop("doc_id").distinct(), doc_ranges, KEY_COLUMNS
    )
    schema = f"{KEY_SCHEMA}, token_start long, tokens array<int>"
    pieces = texts.mapInArrow(partial(_slice_tokens, tokenizer=tokenizer), schema)
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    return (
        lookup_join(plan, pieces, [*KEY_COLUMNS, "token_start"])
        .groupBy("sequence_id", "capacity")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "capacity",
            F.flatten("pieces.tokens").alias("tokens"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _count_batch_tokens(batches: Batches, tokenizer: Tokenizer) -> Batches:
    encode = tokenizer.encoder()
    for batch in slice_by_text_size(batches):
        counts = [len(encode(text)) for text in batch["text"].to_pylist()]
        yield append_columns(
            batch.drop_columns("text"), n_tokens=pa.array(counts, pa.int64())
        )


def _slice_tokens(batches: Batches, tokenizer: Tokenizer) -> Batches:
    encode = tokenizer.encoder()
    for batch in slice_by_text_size(batches):
        row_indices, starts, pieces = [], [], []
        for row_index, row in enumerate(batch.to_pylist()):
            tokens = encode(row["text"])
            for token_range in row["cuts"]:
                row_indices.append(row_index)
                starts.append(token_range["token_start"])
                pieces.append(tokens[starts[-1] : starts[-1] + token_range["n_tokens"]])
        yield append_columns(
            batch.select(KEY_COLUMNS).take(row_indices),
            token_start=pa.array(starts, pa.int64()),
            tokens=pa.array(pieces, pa.list_(pa.int32())),
        )


def _pack_shard(
    shard: pa.Table, costs: Mapping[int, float], num_shards: int
) -> pa.Table:
    shard_id = shard["shard"][0].as_py()
    sort_keys = [(name, "ascending") for name in (*KEY_COLUMNS, "copy", "token_start")]
    pieces = shard.drop_columns("shard").sort_by(sort_keys)
    sizes = pieces["n_tokens"].to_pylist()
    placements = [()] * len(sizes)
    for bin_index, (capacity, item_indices) in enumerate(
        best_fit_decreasing(sizes, costs)
    ):
        *offsets, used = accumulate((sizes[index] for index in item_indices), initial=0)
        for index, offset in zip(item_indices, offsets):
            placements[index] = (
                shard_id + bin_index * num_shards,
                capacity,
                used,
                offset,
            )
    for name, values in zip(
        ("sequence_id", "capacity", "used", "offset"), zip(*placements)
    ):
        pieces = pieces.append_column(name, pa.array(values, pa.int64()))
    return pieces
