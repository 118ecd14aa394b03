"""Exact substring deduplication with a distributed, enhanced suffix array.

Sampled suffixes (:mod:`.suffix_sampling`) are bucketed by prefix, so each bucket is a contiguous
range of the corpus's suffix array. A task sorts a bucket and scans its interval tree
(:mod:`.interval_tree`) for maximal repeats and all of their occurrences.

Two steps keep buckets small. Suffixes with identical contexts are deduplicated into a single leaf.
Any bucket that is still too large for a task is split into its leaves' substrings of
``min_length`` bytes, which are matched individually.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.batches import Batches, append_columns, rebatch_by_group
from lectern.llm.documents import KEY_COLUMNS, KEY_SCHEMA, rank_to_id, to_keyed_rows
from lectern.llm.interval_tree import RepeatGroup, find_maximal_repeats
from lectern.llm.spans import (
    SPAN_COLUMNS,
    remove_spans,
    find_duplicate_spans,
    corpus_position,
)
from lectern.llm.suffix_sampling import anchor_window_size, sample_suffixes
from lectern.operators.joins import lookup_join
from lectern.plans.lineage import scratch_tables, settle
from lectern.plans.sizes import materialize_with_stats

MAX_BUCKET_BYTES = 16 << 20


@dataclass(frozen=True)
class _SuffixArray:
    """All sampled ``suffixes`` and their leaves, split by bucket size.

    ``bounded`` holds leaves from buckets within the size limit, and ``crowded`` those from
    oversized buckets. A leaf is the earliest suffix with a given ``digest``, and is flagged as
    ``repeated`` if other suffixes share that digest.
    """

    suffixes: DataFrame
    bounded: DataFrame
    crowded: DataFrame


def remove_repeats(
    docs: DataFrame, min_length: int = 100, max_bucket_bytes: int = MAX_BUCKET_BYTES
) -> DataFrame:
    """Remove duplicate substrings, keeping the first occurrence.

    Returns each row's ``doc_id``, ``n_bytes``, maximal ``removed`` spans and ``kept`` bytes.

    A byte is removed if it is part of a substring of ``min_length`` UTF-8 bytes that also starts
    in an earlier document or earlier in the same one, even if the occurrences overlap. Substrings
    never cross document boundaries. A span can end mid-character, so ``kept`` is binary.

    Null text is treated as empty. Rows with the same id and text count as one document and get
    the same result. Ties on id are broken by text hash, and null ids sort last. Other columns are
    dropped. ``max_bucket_bytes`` limits task memory and never affects the result.
    """
    rows = to_keyed_rows(docs)
    with scratch_tables(docs.sparkSession) as materialize:
        suffix_array = _build_suffix_array(
            sample_suffixes(rows, min_length), materialize, max_bucket_bytes
        )
        scan_buckets = partial(_find_duplicate_spans, min_length=min_length)
        cross_leaf_spans = suffix_array.bounded.mapInArrow(
            scan_buckets, f"{KEY_SCHEMA}, start int, end int"
        )
        span_sources = [
            suffix_array.suffixes,
            _substring_spans(suffix_array.crowded, min_length),
        ]
        same_digest_spans = find_duplicate_spans(
            DataFrame.union(
                *[df.select("digest", *SPAN_COLUMNS) for df in span_sources]
            )
        )
        return remove_spans(rows, cross_leaf_spans.union(same_digest_spans))


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = 100,
    reach: int = 1000,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Return ``repeat``, ``length``, ``doc_id`` and ``start`` for each maximal repeat occurrence.

    A maximal repeat has at least ``min_length`` bytes and cannot be extended in either direction
    without losing an occurrence. ``repeat`` is the MD5 digest of its bytes. A repeat longer than
    ``reach`` bytes may be truncated if another repeat starts inside it. Repeats in buckets larger
    than ``max_bucket_bytes`` are reported as substrings of ``min_length`` bytes. Nulls and id ties
    are handled as in :func:`remove_repeats`, and duplicate rows are listed once.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        sampled_suffixes = sample_suffixes(to_keyed_rows(docs), min_length, reach)
        suffix_array = _build_suffix_array(
            sampled_suffixes, materialize, max_bucket_bytes
        )
        scan_buckets = partial(_group_members, min_length=min_length)
        leaf_repeats = suffix_array.bounded.mapInArrow(
            scan_buckets, "digest binary, offset int, content binary"
        )
        members = leaf_repeats.select(
            F.unhex(F.md5("content")).alias("repeat"),
            F.octet_length("content").alias("length"),
            "digest",
            "offset",
        )
        substrings = _substring_spans(suffix_array.crowded, min_length)
        members = members.union(
            substrings.select("digest", F.lit(min_length), "leaf", "offset")
        )
        start = (F.col("start") + F.col("offset")).alias("start")
        occurrences = lookup_join(
            suffix_array.suffixes.select("digest", *SPAN_COLUMNS), members, ["digest"]
        )
        occurrences = materialize(
            occurrences.select("repeat", "length", *KEY_COLUMNS, start).distinct()
        )
        duplicate_counts = (
            occurrences.groupBy("repeat").count().filter(F.col("count") > 1)
        )
        hex_digest = F.lower(F.hex("repeat"))
        doc_id = rank_to_id(F.col("rank")).alias("doc_id")
        groups = lookup_join(occurrences, duplicate_counts, ["repeat"])
        return settle(
            groups.select(hex_digest.alias("repeat"), "length", doc_id, "start")
        )


def _build_suffix_array(
    sampled_suffixes: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
    max_bucket_bytes: int,
) -> _SuffixArray:
    digest = F.unhex(
        F.md5(F.concat(F.format_string("%d:", "lead").cast("binary"), "context"))
    )
    suffixes = materialize(sampled_suffixes.withColumn("digest", digest))
    first_position = F.min(corpus_position())
    last_position = F.max(corpus_position())
    leaves = settle(
        suffixes.groupBy("anchor", "lead", "context")
        .agg(
            first_position.alias("first"),
            (first_position != last_position).alias("repeated"),
        )
        .select(
            "anchor", "lead", "context", digest.alias("digest"), "repeated", "first.*"
        )
    )
    bucket_sizes = leaves.groupBy("anchor").agg(
        F.sum(F.octet_length("context")).alias("excess")
    )
    oversized_buckets = materialize_with_stats(
        bucket_sizes.filter(F.col("excess") > max_bucket_bytes), settle
    )
    leaves = lookup_join(leaves, oversized_buckets, ["anchor"], "left")
    bounded_leaves = leaves.filter(F.col("excess").isNull()).repartition("anchor")
    # Contexts near the beginning of a text all start at 0, so "lead" is needed as a tie-breaker.
    sorted_leaves = bounded_leaves.sortWithinPartitions(
        "anchor", *KEY_COLUMNS, "start", "lead"
    )
    return _SuffixArray(
        suffixes, sorted_leaves, leaves.filter(F.col("excess").isNotNull())
    )


def _substring_spans(leaves: DataFrame, length: int) -> DataFrame:
    """Return a span per substring of ``length`` bytes, with ``digest``, ``leaf`` and ``offset``."""
    offsets = F.sequence(F.lit(0), F.octet_length("context") - length)
    start = F.col("start") + F.col("offset")
    context = F.col("context")
    return leaves.withColumn("offset", F.explode(offsets)).select(
        *KEY_COLUMNS,
        start.alias("start"),
        (start + length).alias("end"),
        F.unhex(F.md5(F.substring(context, F.col("offset") + 1, F.lit(length)))).alias(
            "digest"
        ),
        F.col("digest").alias("leaf"),
        "offset",
    )


def _iter_repeat_groups(
    leaves: pa.RecordBatch, bucket_bounds: list[int], min_length: int
) -> Iterator[RepeatGroup]:
    """Yield each bucket's maximal repeat groups, with batch row indices as members."""
    contexts = list(zip(leaves["context"].to_pylist(), leaves["lead"].to_pylist()))
    is_repeated = leaves["repeated"].to_pylist()
    for start, end in pairwise(bucket_bounds):
        # Add a leaf twice if it represents multiple suffixes, so it forms a group on its own.
        row_indices = [
            *range(start, end),
            *(row for row in range(start, end) if is_repeated[row]),
        ]
        bucket = [contexts[row] for row in row_indices]
        suffixes = [context[lead:] for context, lead in bucket]
        reversed_prefixes = [context[:lead][::-1] for context, lead in bucket]
        for left, right, members in find_maximal_repeats(
            suffixes, reversed_prefixes, min_length
        ):
            yield RepeatGroup(
                left, right, sorted({row_indices[member] for member in members})
            )


def _find_duplicate_spans(batches: Batches, min_length: int) -> Batches:
    """Yield one span per leaf, covering all groups in which it is not the first occurrence.

    Every group contains the anchor, so their union is one contiguous span around it.
    """
    for leaves, bucket_bounds in rebatch_by_group(batches, "anchor"):
        left_extents: dict[int, int] = {}
        right_extents: dict[int, int] = {}
        for left, right, members in _iter_repeat_groups(
            leaves, bucket_bounds.tolist(), min_length
        ):
            for row in members[1:]:
                left_extents[row] = max(left, left_extents.get(row, 0))
                right_extents[row] = max(right, right_extents.get(row, 0))
        duplicates = leaves.take(pa.array(left_extents, pa.int64()))
        anchor_positions = (
            duplicates["start"].to_numpy() + duplicates["lead"].to_numpy()
        )
        yield append_columns(
            duplicates.select(KEY_COLUMNS),
            start=pa.array(anchor_positions - list(left_extents.values()), pa.int32()),
            end=pa.array(anchor_positions + list(right_extents.values()), pa.int32()),
        )


def _group_members(batches: Batches, min_length: int) -> Batches:
    """Yield the repeat's ``content`` and context ``offset`` for each leaf in each group."""
    for leaves, bucket_bounds in rebatch_by_group(batches, "anchor"):
        for left, right, members in _iter_repeat_groups(
            leaves, bucket_bounds.tolist(), min_length
        ):
            # A repeat that starts before the context window belongs to an earlier anchor.
            if left == anchor_window_size(min_length):
                continue
            offsets = leaves["lead"].to_numpy()[members] - left
            content = leaves["context"][members[0]].as_py()[offsets[0] :][
                : left + right
            ]
            digests = leaves.select(["digest"]).take(members)
            yield append_columns(
                digests, offset=offsets, content=pa.repeat(content, len(members))
            )
