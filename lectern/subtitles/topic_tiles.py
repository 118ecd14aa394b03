"""EM iterations for the topic model, over a count matrix that is partitioned into tiles once.

A tile is a block of lessons (a grid row) by keywords (a grid column), both of bounded size. In each
iteration, a tile distributes its counts across topics and sends its partial sums for each model
shard to the tile that owns the shard. The owner aggregates them and replies with the totals, so
iterations shuffle only the model, never the input counts.

A shard is keyed by ``(kind, index)``. Its ``counts`` array has shape ``(topics, len(ids))``.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lectern.plans.lineage import settle
from lectern.plans.sizes import choose_num_partitions

# Additive smoothing for expected counts, so that no topic gets stuck at zero probability.
PRIOR = 1e-3

_MIN_CELLS_PER_TASK = 20_000
_MAX_CELLS_PER_TASK = 25_000_000
_MAX_COUNTS_PER_SIDE = 20_000_000
_PACK_CELLS = 50_000
_MIN_COLUMNS = 4
_CHECKPOINT_INTERVAL = 6
_CELLS, _LESSONS, _WORDS, _ALL = range(4)

# Pickle task functions by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_expected_counts(
    cells: DataFrame, start: Column, topics: int, passes: int
) -> DataFrame:
    """Compute expected topic ``counts`` per ``file_id``, per ``word`` and for the whole corpus.

    ``cells`` has a ``total`` per ``file_id`` and ``word``. ``start`` gives each ``file_id``'s
    initial topic weights, used to distribute its counts before the first iteration.
    """
    spark, cells = cells.sparkSession, settle(cells.dropna())
    size_exprs = [
        F.count("*"),
        F.approx_count_distinct("file_id"),
        F.approx_count_distinct("word"),
    ]
    num_cells, num_lessons, num_words = (
        max(size, 1) for size in cells.agg(*size_exprs).first()
    )
    rows = math.ceil(num_lessons * topics / _MAX_COUNTS_PER_SIDE)
    # Each grid column adds a round trip of lesson counts, which should not exceed keyword traffic.
    column_budget = max(_MIN_COLUMNS, num_words // (2 * num_lessons))
    columns = max(
        min(
            column_budget, choose_num_partitions(spark, num_cells, _MIN_CELLS_PER_TASK)
        ),
        math.ceil(num_words * topics / _MAX_COUNTS_PER_SIDE),
        math.ceil(num_cells / rows / _MAX_CELLS_PER_TASK),
    )
    num_tiles = rows * columns
    row = F.pmod(F.xxhash64("file_id"), F.lit(rows)).alias("row")
    shard = F.pmod(
        F.xxhash64("word"),
        F.lit(columns * math.ceil(num_cells / num_tiles / _PACK_CELLS)),
    )
    packed_cells = (
        cells.select("*", row, shard.alias("shard"))
        .repartition("row", "shard")
        .groupBy("row", "shard")
        .agg(*map(F.collect_list, ("file_id", "word", "total")))
    )
    packed_cells = _checkpoint_rdd(
        packed_cells.rdd.map(partial(_pack_cells, columns=columns)).partitionBy(
            num_tiles
        )
    )
    initial_weights = cells.select("file_id").distinct().select(row, "file_id", start)
    messages = initial_weights.rdd.mapPartitions(
        partial(_build_initial_messages, columns=columns)
    ).partitionBy(num_tiles)
    for iteration in range(passes + 1):
        e_step = partial(
            _compute_partial_counts, rows=rows, columns=columns, at_start=not iteration
        )
        # A union of RDDs with the same partitioner concatenates their corresponding partitions.
        sums = messages.union(packed_cells).mapPartitions(e_step).partitionBy(num_tiles)
        if (iteration + 1) % _CHECKPOINT_INTERVAL == 0:
            sums = _checkpoint_rdd(sums)
        remote_replies = sums.mapPartitions(
            partial(_build_replies, to_self=False)
        ).partitionBy(num_tiles)
        messages = sums.mapPartitions(
            partial(_build_replies, to_self=True), True
        ).union(remote_replies)
    schema = "file_id long, word string, counts array<double>"
    return settle(
        spark.createDataFrame(
            sums.mapPartitions(_counts_to_rows), schema, verifySchema=False
        )
    )


def _checkpoint_rdd(items: RDD) -> RDD:
    """Eagerly checkpoint the RDD and clean up its upstream shuffle files."""
    checkpointed = items.mapPartitions(iter, preservesPartitioning=True)
    checkpointed.checkpoint()
    checkpointed.count()
    items.cleanShuffleDependencies(True)
    return checkpointed


def _pack_cells(cells: Row, columns: int) -> tuple:
    row, shard, lesson_ids, words, totals = cells
    vocab = {word: index for index, word in enumerate(sorted(set(words)))}
    word_indices = np.array([vocab[word] for word in words], np.int32)
    order = np.argsort(lesson_ids)
    arrays = np.array(lesson_ids)[order], word_indices[order], np.array(totals)[order]
    return row * columns + shard % columns, (
        (_CELLS, shard),
        np.array([*vocab], object),
        arrays,
    )


def _build_initial_messages(starts: Iterator[Row], columns: int) -> Iterator[tuple]:
    while batch := list(islice(starts, _PACK_CELLS)):
        rows, ids, weights = map(np.array, zip(*batch))
        for row in np.unique(rows).tolist():
            message = (_LESSONS, row), ids[rows == row], weights[rows == row].T
            yield from ((row * columns + column, message) for column in range(columns))


def _compute_partial_counts(
    items: Iterable[tuple], rows: int, columns: int, at_start: bool
) -> Iterator[tuple]:
    """Yield a tile's partial sums, keyed by shard owner. Its messages must precede its cells."""
    shard_counts = {}
    for (tile, is_cell_group), group in groupby(
        items, lambda item: (item[0], item[1][0][0] == _CELLS)
    ):
        if not is_cell_group:
            messages = [message for _, message in group]
            shard_counts = {
                shard_key: counts
                for shard_key, _, counts in messages
                if shard_key[0] != _LESSONS
            }
            messages = [message for message in messages if message[0][0] == _LESSONS]
            continue
        lesson_ids = np.sort(np.hstack([ids for _, ids, _ in messages]))
        lesson_weights = np.empty((len(messages[0][2]), len(lesson_ids)))
        while messages:
            _, ids, counts = messages.pop()
            weights = counts if at_start else (counts + PRIOR) / shard_counts[_ALL, 0]
            lesson_weights[:, np.searchsorted(lesson_ids, ids)] = weights
        lesson_sums = np.zeros_like(lesson_weights)
        for _, ((_, shard), words, (ids, word_indices, totals)) in group:
            lesson_indices = np.searchsorted(lesson_ids, ids)
            expected_counts = lesson_weights.take(lesson_indices, axis=1)
            if not at_start:
                expected_counts *= (shard_counts.pop((_WORDS, shard)) + PRIOR).take(
                    word_indices, axis=1
                )
            expected_counts *= totals / expected_counts.sum(axis=0)
            for topic_sums, topic_counts in zip(lesson_sums, expected_counts):
                np.add.at(topic_sums, lesson_indices, topic_counts)
            word_sums = np.array(
                [
                    np.bincount(word_indices, topic_counts)
                    for topic_counts in expected_counts
                ]
            )
            yield shard % (rows * columns), ((_WORDS, shard), tile, words, word_sums)
        row_start = tile - tile % columns
        has_counts = lesson_sums.any(axis=0)
        for column in range(columns):
            owner = row_start + column
            mask = has_counts & (lesson_ids % columns == column)
            yield owner, (
                (_LESSONS, owner),
                tile,
                lesson_ids[mask],
                lesson_sums[:, mask],
            )
        yield 0, ((_ALL, 0), tile, np.zeros(1), lesson_sums.sum(axis=1, keepdims=True))


def _group_messages_by_shard(sums: Iterable[tuple]) -> dict[tuple, list[tuple]]:
    """Group ``(sender, ids, counts)`` messages by owner tile and shard key."""
    messages_by_shard = defaultdict(list)
    for owner, (shard_key, *message) in sums:
        messages_by_shard[owner, shard_key].append(message)
    return messages_by_shard


def _sum_messages(messages: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    if len(messages) == 1:
        return messages[0][1:]
    unique_ids = np.unique(np.hstack([ids for _, ids, _ in messages]))
    totals = np.zeros((len(messages[0][2]), len(unique_ids)))
    for _, ids, counts in sorted(messages, key=lambda message: message[0]):
        totals[:, np.searchsorted(unique_ids, ids)] += counts
    return unique_ids, totals


def _build_replies(sums: Iterable[tuple], to_self: bool) -> Iterator[tuple]:
    """Yield totals for each sender's ids: to the owner if ``to_self``, otherwise to other tiles."""
    for (owner, shard_key), messages in _group_messages_by_shard(sums).items():
        if recipients := [
            (tile, ids) for tile, ids, _ in messages if (tile == owner) == to_self
        ]:
            unique_ids, totals = _sum_messages(messages)
            for tile, ids in recipients:
                counts = (
                    totals
                    if ids is unique_ids
                    else totals[:, np.searchsorted(unique_ids, ids)]
                )
                yield tile, (shard_key, ids, counts)


def _counts_to_rows(sums: Iterable[tuple]) -> Iterator[tuple]:
    for (_, (kind, _)), messages in _group_messages_by_shard(sums).items():
        unique_ids, totals = _sum_messages(messages)
        for key, counts in zip(unique_ids.tolist(), totals.T):
            lesson_id, word = (
                key if kind == target_kind else None
                for target_kind in (_LESSONS, _WORDS)
            )
            yield lesson_id, word, counts.tolist()
