"""Sample suffixes for a sparse suffix array that still detects every long repeat in a corpus.

Each string of ``min_length`` bytes has an *anchor* (minimizer): the substring a third of its length
with the lowest hash. Equal strings have their anchor at the same offset, so only suffixes starting
at anchors are needed (Grabowski and Raniszewski, 2015). Two kinds of anchor are safe to drop. A
unique anchor is not part of any repeat. An anchor always preceded by the same bytes, back to the
previous anchor, only continues repeats, so the earlier anchor's suffix is extended to cover it.

Hashes are only used to select suffixes. Repeats are found by comparing bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.batches import (
    Batches,
    Texts,
    append_columns,
    run_bounds,
    slice_by_text_size,
)
from lectern.llm.documents import KEY_COLUMNS, KEY_SCHEMA, join_document_results
from lectern.llm.hashing import mix64, random_uint64, rolling_hashes, rolling_minima
from lectern.operators.joins import lookup_join
from lectern.plans.lineage import scratch_tables, settle
from lectern.plans.sizes import materialize_with_stats

_BYTE_CODES = random_uint64(256, seed=1)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def sample_suffixes(rows: DataFrame, min_length: int, reach: int = 0) -> DataFrame:
    """Return the suffixes at which a repeat may begin, as spans of the keyed rows.

    Each span has its ``anchor`` hash and its bytes as ``context``. The suffix starts after ``lead``
    bytes, one more than the maximum offset of an anchor within its string. It ends with the last
    string not assigned to a later suffix, and is extended to at least ``reach`` bytes. Spans are
    clipped to the document boundaries.
    """
    if min_length < 3:
        raise ValueError(f"min_length must be at least 3, not {min_length}.")
    texts_df = rows.select(*KEY_COLUMNS, "text")
    schema = f"{KEY_SCHEMA}, position int, anchor long, approach long"
    with scratch_tables(rows.sparkSession) as materialize:
        anchors_df = materialize(
            texts_df.mapInArrow(partial(_find_anchors, min_length=min_length), schema)
        )
        is_left_diverse = F.min("approach") != F.max("approach")
        repeated_anchors_df = (
            anchors_df.groupBy("anchor")
            .agg(is_left_diverse.alias("diverse"), F.count("*").alias("count"))
            .filter(F.col("count") > 1)
            .drop("count")
        )
        doc_anchors_df = (
            lookup_join(
                anchors_df.drop("approach"),
                materialize_with_stats(repeated_anchors_df, settle),
                ["anchor"],
            )
            .groupBy(*KEY_COLUMNS)
            .agg(F.collect_list(F.struct("position", "diverse")).alias("marks"))
        )
        joined_df = join_document_results(texts_df, doc_anchors_df, "inner")
    schema = f"{KEY_SCHEMA}, start int, end int, lead int, context binary"
    suffixes_df = joined_df.mapInArrow(
        partial(_extract_contexts, min_length=min_length, reach=reach), schema
    )
    anchor = F.substring("context", F.col("lead") + 1, F.lit(_anchor_size(min_length)))
    return suffixes_df.withColumn("anchor", F.xxhash64(anchor))


def anchor_window_size(min_length: int) -> int:
    """Return the number of possible anchor positions in a string of ``min_length`` bytes."""
    return min_length - _anchor_size(min_length) + 1


def _anchor_size(min_length: int) -> int:
    return min_length // 3


def _find_anchors(batches: Batches, min_length: int) -> Batches:
    """Yield each anchor's ``position``, hash and left-context hash (``approach``).

    The left context extends back to the previous anchor.
    """
    anchor_size = _anchor_size(min_length)
    window_size = anchor_window_size(min_length)
    for batch in slice_by_text_size(batches):
        texts = Texts.of(batch["text"])
        hashes = rolling_hashes(_BYTE_CODES[texts.data], anchor_size)
        # Pack the position into the low 32 bits so that the minimum also gives the argmin.
        packed_hashes = (hashes & ~_LOW_32_BITS_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = rolling_minima(packed_hashes, window_size)
        minimizers = minimizers[texts.bytes_left()[: len(minimizers)] >= min_length]
        positions = (
            minimizers[run_bounds(minimizers)[:-1]] & _LOW_32_BITS_MASK
        ).astype(np.int64)
        doc_indices = texts.owners(positions)
        keys = batch.select(KEY_COLUMNS).take(doc_indices)

        prev_positions = np.roll(positions, 1)
        context_hashes = (positions - prev_positions).astype(np.uint64)
        for offset in range(0, window_size, anchor_size):
            context_hashes = (
                mix64(context_hashes)
                ^ hashes[np.minimum(prev_positions + offset, positions)]
            )
        # A document's first anchor has no predecessor, so use a hash unique to that document.
        first_indices = run_bounds(doc_indices)[:-1]
        rank, variant = (
            keys[name].to_numpy().view(np.uint64)[first_indices] for name in KEY_COLUMNS
        )
        context_hashes[first_indices] = mix64(rank) ^ variant
        yield append_columns(
            keys,
            position=(positions - texts.bounds[doc_indices]).astype(np.int32),
            anchor=hashes[positions].view(np.int64),
            approach=context_hashes.view(np.int64),
        )


def _extract_contexts(batches: Batches, min_length: int, reach: int) -> Batches:
    """Extract a context for each left-diverse anchor, covering the non-diverse anchors after it."""
    for batch in slice_by_text_size(batches):
        texts = Texts.of(batch["text"])
        anchors = batch["marks"].flatten()
        doc_offsets = np.repeat(
            texts.bounds[:-1], pc.list_value_length(batch["marks"]).to_numpy()
        )
        positions, first_indices = np.unique(
            doc_offsets + anchors.field("position").to_numpy(), return_index=True
        )
        is_suffix_start = anchors.field("diverse").to_numpy(zero_copy_only=False)[
            first_indices
        ]
        is_suffix_start[run_bounds(texts.owners(positions))[:-1]] = True
        first_anchors = positions[is_suffix_start]
        last_anchors = positions[np.roll(is_suffix_start, -1)]
        doc_indices = texts.owners(first_anchors)
        starts = np.maximum(
            first_anchors - anchor_window_size(min_length), texts.bounds[doc_indices]
        )
        ends = np.minimum(
            np.maximum(last_anchors + min_length, first_anchors + reach),
            texts.bounds[doc_indices + 1],
        )
        data = texts.data.tobytes()
        contexts = [
            data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield append_columns(
            batch.select(KEY_COLUMNS).take(doc_indices),
            start=(starts - texts.bounds[doc_indices]).astype(np.int32),
            end=(ends - texts.bounds[doc_indices]).astype(np.int32),
            lead=(first_anchors - starts).astype(np.int32),
            context=pa.array(contexts, pa.binary()),
        )
