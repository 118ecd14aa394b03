"""Deduplicate passages using content-defined chunking with a gear rolling hash."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from lectern.llm.batches import (
    Batches,
    Texts,
    concat_ranges,
    append_columns,
    slice_by_text_size,
)
from lectern.llm.documents import KEY_COLUMNS, KEY_SCHEMA, to_keyed_rows
from lectern.llm.hashing import random_uint64, rolling_hashes, rolling_minima
from lectern.llm.spans import remove_spans, find_duplicate_spans
from lectern.plans.lineage import scratch_tables

GEAR_TABLE = random_uint64(256).astype(np.uint32)

# With ``hash = (hash << 1) + GEAR_TABLE[byte]``, a byte shifts out of a 32-bit hash in 32 steps.
_HASH_WINDOW_BYTES = 32
_MAX_CONTINUATION_BYTES = 3


def chunk_documents(
    docs: DataFrame, radius: int = 20, max_size: int = 256
) -> DataFrame:
    """Split each text into chunks, returned as byte spans with a 128-bit content ``digest``.

    A boundary follows each byte whose gear hash is lower than those of the ``radius`` bytes on
    either side. Boundaries depend only on local content, so an insertion affects only nearby ones.
    Chunk sizes average twice the radius and vary less than with bit-mask chunking (Bjørner, Blass
    and Gurevich, 2010). Text with no local minimum, such as one repeated character, is split every
    ``max_size`` bytes. A boundary inside a multibyte character moves to the start of that
    character. Null and empty texts produce no chunks.
    """
    if not _MAX_CONTINUATION_BYTES < radius < max_size:
        raise ValueError("The radius must be at least 4 and less than max_size.")
    chunk_fn = partial(_chunk_batches, radius=radius, max_size=max_size)
    schema = f"{KEY_SCHEMA}, start int, end int, digest binary"
    return to_keyed_rows(docs).select(*KEY_COLUMNS, "text").mapInArrow(chunk_fn, schema)


def remove_duplicate_chunks(
    docs: DataFrame, min_run: int = 100, radius: int = 20, max_size: int = 256
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``removed`` byte spans and deduplicated ``text``.

    A chunk is a duplicate if its digest occurs in an earlier document or earlier in the same one.
    Consecutive duplicates are removed only if they total at least ``min_run`` bytes, which
    preserves common phrases. The first occurrence is always kept, as are the partial chunks at
    either end of a repeated passage.

    Null text is treated as empty. Rows with the same id and text are one document and get the same
    result. Ties on id are broken by text hash, and null ids sort last. Other columns are dropped.
    Duplicate detection shuffles only digests and positions.
    """
    with scratch_tables(docs.sparkSession) as store:
        duplicates = find_duplicate_spans(
            store(chunk_documents(docs, radius, max_size))
        )
        deduplicated = remove_spans(to_keyed_rows(docs), duplicates, min_run)
    return deduplicated.withColumn("text", deduplicated["kept"].cast("string")).drop(
        "kept"
    )


def chunk_bounds(texts: Texts, radius: int, max_size: int) -> np.ndarray:
    """Return the start offset of each chunk, followed by the end offset of the last."""
    hashes = rolling_hashes(GEAR_TABLE[texts.data], _HASH_WINDOW_BYTES, base=2)
    window_minima = rolling_minima(hashes, radius)
    neighbour_minima = np.minimum(
        window_minima[: -radius - 1], window_minima[radius + 1 :]
    )
    # Start offsets of the comparison windows. Each window must lie within a single text.
    window_starts = np.flatnonzero(hashes[radius:-radius] < neighbour_minima)
    window_starts = window_starts[
        window_starts + 2 * radius + _HASH_WINDOW_BYTES
        <= texts.bounds[texts.owners(window_starts) + 1]
    ]
    boundaries = np.union1d(window_starts + radius + _HASH_WINDOW_BYTES, texts.bounds)
    chunk_counts = -(-np.diff(boundaries) // max_size)
    starts = np.repeat(boundaries[:-1], chunk_counts) + max_size * concat_ranges(
        chunk_counts
    )
    text_starts = texts.bounds[texts.owners(starts)]
    for _ in range(_MAX_CONTINUATION_BYTES):
        starts -= (texts.data[starts] >> 6 == 0b10) & (starts > text_starts)
    return np.union1d(starts, texts.bounds)


def _chunk_batches(batches: Batches, radius: int, max_size: int) -> Batches:
    for batch in slice_by_text_size(batches):
        texts = Texts.of(batch["text"])
        bounds = chunk_bounds(texts, radius, max_size)
        data, offsets = texts.data.tobytes(), bounds.tolist()
        digests = [
            xxh3_128_digest(data[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        row_indices = texts.owners(bounds[:-1])
        yield append_columns(
            batch.select(KEY_COLUMNS).take(row_indices),
            start=(bounds[:-1] - texts.bounds[row_indices]).astype(np.int32),
            end=(bounds[1:] - texts.bounds[row_indices]).astype(np.int32),
            digest=pa.array(digests, pa.binary()),
        )
