"""Find and remove duplicate byte ranges in documents.

A span is a row with a document's ``KEY_COLUMNS``, a ``start`` and an exclusive ``end``. Offsets are
in UTF-8 bytes.
"""

from collections.abc import Iterable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lectern.llm.batches import Batches, slice_by_text_size
from lectern.llm.documents import KEY_COLUMNS, join_document_results
from lectern.operators.joins import lookup_join
from lectern.plans.lineage import settle
from lectern.plans.sizes import materialize_with_stats

SPAN_COLUMNS = [*KEY_COLUMNS, "start", "end"]

_SPAN_REMOVAL_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "kept": pa.binary(),
    }
)


def corpus_position() -> Column:
    """Return a sort key that orders spans by their start position in the corpus."""
    return F.struct(*KEY_COLUMNS, "start")


def find_duplicate_spans(spans_df: DataFrame) -> DataFrame:
    """Return the spans whose ``digest`` also occurs earlier. The input should be materialized.

    Duplicates are pre-aggregated before the shuffle and hot digests are spread across tasks, so no
    single task has to process every occurrence of a string.
    """
    originals_df = (
        spans_df.groupBy("digest")
        .agg(F.min(corpus_position()).alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    occurrences_df = lookup_join(
        spans_df.select("digest", *SPAN_COLUMNS),
        materialize_with_stats(originals_df, settle),
        ["digest"],
    )
    return occurrences_df.where(corpus_position() != F.col("original")).select(
        *SPAN_COLUMNS
    )


def remove_spans(rows: DataFrame, spans_df: DataFrame, min_run: int = 1) -> DataFrame:
    """Remove spans from the text of each keyed row.

    Returns ``doc_id``, ``n_bytes``, the ``removed`` intervals and the remaining bytes as ``kept``.
    Overlapping or adjacent spans are merged, and intervals shorter than ``min_run`` bytes are kept.
    """
    offset_aggs = [
        F.collect_list(column).alias(f"{column}s") for column in ("start", "end")
    ]
    joined_df = join_document_results(
        rows.select(*KEY_COLUMNS, "doc_id", "text"),
        spans_df.groupBy(*KEY_COLUMNS).agg(*offset_aggs),
    )
    return joined_df.drop(*KEY_COLUMNS).mapInArrow(
        partial(_remove_spans_from_batches, min_run=min_run),
        from_arrow_schema(_SPAN_REMOVAL_SCHEMA),
    )


def merge_intervals(
    starts: Iterable[int], ends: Iterable[int]
) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent intervals. ``starts`` and ``ends`` need not be aligned."""
    merged: list[tuple[int, int]] = []
    for start, end in zip(sorted(starts), sorted(ends)):
        if merged and start <= merged[-1][1]:
            start = merged.pop()[0]
        merged.append((start, end))
    return merged


def _remove_spans_from_batches(batches: Batches, min_run: int) -> Batches:
    for batch in slice_by_text_size(batches):
        texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
        removed_spans, cleaned_texts = [], []
        for text, spans in zip(texts, batch.select(["starts", "ends"]).to_pylist()):
            intervals = merge_intervals(spans["starts"] or (), spans["ends"] or ())
            removed_spans.append(
                [(start, end) for start, end in intervals if end - start >= min_run]
            )
            offsets = [
                0,
                *(offset for span in removed_spans[-1] for offset in span),
                len(text),
            ]
            cleaned_texts.append(
                b"".join(
                    text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
                )
            )
        yield pa.record_batch(
            [batch["doc_id"], list(map(len, texts)), removed_spans, cleaned_texts],
            schema=_SPAN_REMOVAL_SCHEMA,
        )
