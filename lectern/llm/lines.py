"""Remove exact and near-duplicate lines across a corpus."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lectern.llm.batches import (
    Batches,
    Texts,
    append_columns,
    run_bounds,
    slice_by_text_size,
    rebatch_by_group,
)
from lectern.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    rank_to_id,
    to_keyed_rows,
    to_valid_utf8_rows,
    restore_columns,
    join_document_results,
)
from lectern.llm.edit_distance import max_edit_distance, is_within_edit_distance
from lectern.llm.short_lines import assign_length_bands, find_component_roots
from lectern.llm.simhash import (
    BLOCK_BYTES,
    FAN_OUT,
    MAX_LEVELS,
    MIN_WORDS_FOR_SEGMENTS,
    find_similar_pairs,
    compute_fingerprints,
    get_candidate_mask,
    split_buckets,
)
from lectern.llm.tiles import TILE_KEYS, assign_tiles, union_find
from lectern.llm.words import WORD_BYTES, Words
from lectern.operators.graphs import connected_components
from lectern.operators.joins import lookup_join
from lectern.plans.lineage import (
    SHUFFLE_CLEANUP_SETTINGS,
    prevent_pushdown,
    union_sequentially,
    scratch_tables,
    settle,
)
from lectern.plans.settings import settings
from lectern.plans.sizes import Measured, estimate_size_bytes, materialize_with_stats

_LOCATION_TYPE = "struct<rank: long, variant: long, line_no: int>"
_LINK_SCHEMA = f"first {_LOCATION_TYPE}, root {_LOCATION_TYPE}"
_NORMALISATION_TABLE = WORD_BYTES.translate(bytes.maketrans(b"123456789", b"000000000"))
_TILE_LINES = 2048
_TILE_BYTES = 8 << 20
_LINES_PER_TURN = 4_000_000
_MAX_PASSES = 3
_SHORT_TILE_CHARS = 1 << 18
_MAX_SHORT_TILE_GROWTH = 32
_SHORT_HUBS_PER_PASS = 3
_BATCH_TEXT_BYTES = 2 << 20
_PROBED_FINGERPRINTS_PER_TILE = 2000


def normalise_lines(lines: pa.Array) -> list[str]:
    """Lowercase lines, replace each digit with 0 and collapse ASCII punctuation to one space."""
    texts = Texts.of(
        pc.binary_join_element_wise(pc.utf8_lower(lines.cast(pa.string())), "", " ")
    )
    data = np.frombuffer(texts.data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
    in_word = np.append(False, data != ord(" "))
    keep_mask = in_word[1:] | in_word[:-1]
    bounds = texts.bounds - np.searchsorted(np.flatnonzero(~keep_mask), texts.bounds)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data[keep_mask])]
    collapsed = pa.Array.from_buffers(pa.large_string(), len(lines), buffers)
    return pc.ascii_rtrim(collapsed, " ").to_numpy(zero_copy_only=False).tolist()


def find_duplicate_lines(
    docs: DataFrame,
    min_similarity: float = 0.8,
    blocks: int = 12,
    tile_prints: int = 200_000,
) -> DataFrame:
    """Find the exact and near-duplicate lines to remove.

    Returns the document key, zero-based ``line_no``, ``kept_doc_id`` and ``kept_line_no``.

    Text is split on line feeds and compared after :func:`normalise_lines`. Lines that normalise to
    an empty string are never removed. Two lines are similar if their edit similarity
    (1 - distance / longer length) is at least ``min_similarity``. Similar lines are always linked
    if they are equal or either has fewer than six words, regardless of word length. Other similar
    lines are linked if their SimHash fingerprints (``blocks`` blocks of 16 bits) match in two full
    blocks and three quarters of all bits. With four or more blocks, lines that differ by one word
    always match in two blocks, and more blocks improve recall for other pairs. Only the earliest
    occurrence in each connected component is kept.

    Null text has no lines. Rows with the same id and text count as one document and are not
    deduplicated against each other. Ties on id are broken by text hash, and null ids sort last.
    Buckets with more than ``tile_prints`` fingerprints are searched in tiles, which does not
    affect the result.
    """
    if not 0 <= min_similarity <= 1 or not 2 <= blocks <= 64:
        raise ValueError("min_similarity must be from 0 to 1, and blocks from 2 to 64.")
    schema = f"{KEY_SCHEMA}, line_no int, digest binary, print binary, length int, short boolean"
    spark = docs.sparkSession
    fingerprint_fn = partial(_fingerprint_batches, blocks=blocks)
    with scratch_tables(spark) as store:
        lines = store(
            to_valid_utf8_rows(docs).drop("doc_id").mapInArrow(fingerprint_fn, schema)
        )
        aggs = [
            F.min(F.struct(*KEY_COLUMNS, "line_no")).alias("first"),
            F.count("*").alias("copies"),
        ]
        with settings(spark, SHUFFLE_CLEANUP_SETTINGS):
            distinct_lines = store(
                lines.groupBy("digest", "print", "length", "short").agg(*aggs)
            )
        measured_lines = Measured(
            distinct_lines,
            distinct_lines.count(),
            estimate_size_bytes(distinct_lines),
            {},
        )
        simhash_candidates = _find_candidates(measured_lines, blocks, tile_prints)
        length_candidates = assign_length_bands(distinct_lines, min_similarity).select(
            "first", "bands", "home"
        )
        n_passes = _num_shuffle_passes(measured_lines)
        all_candidates = _with_line_text(
            simhash_candidates.unionByName(length_candidates, allowMissingColumns=True),
            docs,
            n_passes,
        )
        banded = all_candidates.select(
            "first", "line", "home", F.explode("bands").alias("bucket")
        )
        banded = banded.withColumn("at_home", F.col("home").eqNullSafe(F.col("bucket")))
        short_links = _compute_short_line_links(banded.drop("home"), min_similarity)
        candidates = all_candidates.filter("print IS NOT NULL").drop("bands", "home")
        clusters = _cluster_lines(
            candidates, short_links, blocks, min_similarity, n_passes
        )
        return settle(_find_duplicate_occurrences(lines, distinct_lines, clusters))


def summarise_line_removals(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, sorted ``removed`` line numbers and cleaned ``text`` per row.

    Null text stays null, duplicate rows get identical results, and other columns are dropped.
    """
    return _apply_line_removals(to_keyed_rows(docs).drop("rest"), duplicates).select(
        "doc_id", "n_lines", "removed", "text"
    )


def drop_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove duplicate lines from ``docs`` and drop rows that become blank as a result."""
    rows = _apply_line_removals(to_keyed_rows(docs), duplicates)
    return restore_columns(
        rows.filter((F.size("removed") == 0) | F.col("text").rlike(r"\S")), docs
    )


def _apply_line_removals(rows: DataFrame, duplicates: DataFrame) -> DataFrame:
    removals = duplicates.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("line_no")).alias("removed")
    )
    lines = F.col("lines")
    removed = F.coalesce("removed", F.array())
    retained = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    cleaned_text = F.array_join(
        F.transform(retained, lambda line_no: lines[line_no]), "\n"
    )
    text = F.when(F.size(removed) > 0, cleaned_text).otherwise(F.col("text"))
    n_lines = F.when(F.col("text") != "", F.size(lines)).otherwise(0).cast("long")
    return (
        join_document_results(rows, removals)
        .withColumn("lines", prevent_pushdown(F.split("text", "\n")))
        .withColumns({"n_lines": n_lines, "removed": removed})
        .withColumn("text", prevent_pushdown(text))
    )


def _find_duplicate_occurrences(
    lines: DataFrame, distinct_lines: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return the location of each duplicate line and of the earliest occurrence in its cluster.

    A line with no exact duplicates occurs only at its ``first`` location, so it needs no lookup.
    """
    repeated = distinct_lines.filter(F.col("copies") > 1).select("first", "digest")
    canonical_location = F.coalesce("earliest", "first").alias("kept")
    canonical_map = settle(
        repeated.join(clusters, "first", "full").select(
            "first", "digest", canonical_location
        )
    )
    digest_lookup = materialize_with_stats(
        canonical_map.filter("digest IS NOT NULL").drop("first"), lambda df: df
    )
    occurrences = lookup_join(
        lines.select("digest", *KEY_COLUMNS, "line_no"), digest_lookup, ["digest"]
    )
    return (
        occurrences.drop("digest")
        .unionByName(canonical_map.filter("digest IS NULL").select("first.*", "kept"))
        .filter(F.struct(*KEY_COLUMNS, "line_no") != F.col("kept"))
        .select(
            *KEY_COLUMNS,
            "line_no",
            rank_to_id(F.col("kept.rank")).alias("kept_doc_id"),
            F.col("kept.line_no").alias("kept_line_no"),
        )
    )


def _num_shuffle_passes(distinct_lines: Measured) -> int:
    """Return the pass count for a corpus-sized shuffle. Each pass is cleaned up before the next."""
    return min(distinct_lines.count // _LINES_PER_TURN + 1, _MAX_PASSES)


def _find_candidates(
    distinct_lines: Measured, blocks: int, tile_prints: int
) -> DataFrame:
    """Return the ``first`` location and each shared ``bucket`` of lines with similar fingerprints.

    Only fingerprints are shuffled, packed together by bucket. As in a radix sort, each shuffle has
    a bounded fan-out, which keeps the packed values large at any corpus size. Buckets are split by
    further shuffles until a typical one fills less than half a tile. These extra shuffles copy the
    packed data, so in that case buckets are processed in sequential passes, and each pass's
    intermediate data is cleaned up before the next starts.

    Packed data that is not materialized would have to be computed twice to measure bucket sizes,
    so the sizes are estimated from a sample. The estimate only affects the number of tiles per
    bucket; all fingerprints in a bucket are compared either way.
    """
    spark = distinct_lines.rows.sparkSession
    levels = [
        n
        for n in range(1, MAX_LEVELS)
        if distinct_lines.count / FAN_OUT**n > tile_prints / 2
    ]
    n_passes = _MAX_PASSES if levels else _num_shuffle_passes(distinct_lines)
    load = F.octet_length("prints") / (BLOCK_BYTES * blocks * tile_prints)
    sample_fraction = (
        1.0 if levels else min(_PROBED_FINGERPRINTS_PER_TILE / tile_prints, 1.0)
    )
    match_fn = partial(_match_fingerprints, blocks=blocks)

    def assign_buckets(packed: DataFrame, level: int) -> DataFrame:
        assign_fn = partial(_assign_sub_buckets, blocks=blocks, level=level)
        return packed.mapInArrow(assign_fn, "bucket long, prints binary")

    def pack_for_pass(rows: DataFrame, pass_id: int) -> DataFrame:
        packed = assign_buckets(rows.selectExpr("0L AS bucket", "print AS prints"), 0)
        return packed.filter(F.pmod(F.xxhash64("bucket"), F.lit(n_passes)) == pass_id)

    def iter_pass_matches() -> Iterator[DataFrame]:
        for pass_id in range(n_passes):
            packed = pack_for_pass(distinct_lines.rows, pass_id)
            with scratch_tables(spark) as store:
                with settings(spark, SHUFFLE_CLEANUP_SETTINGS):
                    for level in levels:
                        packed = store(
                            assign_buckets(packed.hint("rebalance", "bucket"), level)
                        )
                size_sample = (
                    packed
                    if levels
                    else pack_for_pass(
                        distinct_lines.rows.sample(sample_fraction, seed=0), pass_id
                    )
                )
                tiles = assign_tiles(
                    packed, F.col("prints"), load / sample_fraction, size_sample
                )
                yield tiles.mapInArrow(match_fn, "print binary, bucket long").distinct()

    matches = materialize_with_stats(
        union_sequentially(iter_pass_matches()), lambda df: df
    )
    return lookup_join(distinct_lines.rows.select("print", "first"), matches, ["print"])


def _with_line_text(candidates: DataFrame, docs: DataFrame, n_passes: int) -> DataFrame:
    """Add each candidate's ``line``, read from the document in which it first occurs."""
    payload_cols = candidates.drop("first").columns
    texts = to_keyed_rows(docs).select(*KEY_COLUMNS, "text")
    doc_candidates = F.collect_list(F.struct("line_no", *payload_cols)).alias("wanted")
    doc_candidates = (
        candidates.select("first.*", *payload_cols)
        .groupBy(*KEY_COLUMNS)
        .agg(doc_candidates)
    )

    def with_line(candidate: Column) -> Column:
        return candidate.withField("line", F.col("lines")[candidate["line_no"]])

    pass_id = F.pmod(F.xxhash64("rank"), F.lit(n_passes))
    return union_sequentially(
        join_document_results(
            texts.filter(pass_id == n), doc_candidates.filter(pass_id == n), "inner"
        )
        .withColumn("lines", prevent_pushdown(F.split(F.make_valid_utf8("text"), "\n")))
        .select(*KEY_COLUMNS, F.inline(F.transform("wanted", with_line)))
        .select(F.struct(*KEY_COLUMNS, "line_no").alias("first"), *payload_cols, "line")
        .distinct()
        for n in range(n_passes)
    )


def _compute_links(
    tiles: DataFrame, link_fn: Callable[[Batches], Batches], n_passes: int
) -> DataFrame:
    pass_id = F.pmod(F.xxhash64(*TILE_KEYS), F.lit(n_passes))
    return union_sequentially(
        tiles.filter(pass_id == n).mapInArrow(link_fn, _LINK_SCHEMA)
        for n in range(n_passes)
    )


def _compute_short_line_links(banded: DataFrame, min_similarity: float) -> DataFrame:
    """Return links connecting each line to all similar lines in its home bucket (``at_home``).

    Each line is replicated once per hub block in its bucket. To limit replication, block size
    scales with bucket size as far as task memory allows. Beyond that, tiles are processed in
    sequential passes, each with only a few replicas on disk.
    """
    size_load = F.length("line") / _SHORT_TILE_CHARS
    load = F.greatest(
        F.lit(1 / _TILE_LINES), F.least(size_load, F.lit(_MAX_SHORT_TILE_GROWTH))
    )
    bucket_loads = (
        banded.filter("at_home").groupBy("bucket").agg(F.sum(load).alias("load"))
    )
    overload_factor = math.ceil(
        (bucket_loads.agg(F.max("load")).first()[0] or 1) / _SHORT_HUBS_PER_PASS
    )
    tile_scale = min(overload_factor, _MAX_SHORT_TILE_GROWTH)
    n_passes = math.ceil(overload_factor / tile_scale)
    load = F.least(load / tile_scale, F.lit(1))
    tiles = assign_tiles(
        banded, F.col("first"), load, meets_all=F.col("at_home"), hubs_only=True
    )
    return _compute_links(
        tiles, partial(_link_short_lines, min_similarity=min_similarity), n_passes
    )


def _cluster_lines(
    candidates: DataFrame,
    known_links: DataFrame,
    blocks: int,
    min_similarity: float,
    n_passes: int,
) -> DataFrame:
    """Map each linked line's ``first`` location to the ``earliest`` location in its cluster.

    Lines in an oversized bucket are first compared with only two of its blocks, which is enough to
    connect a large cluster of near-duplicates. Lines in the same cluster need no further
    comparison, so only those outside the bucket's largest cluster are then compared with all
    others. The resulting clusters match those of an all-pairs comparison.
    """
    size_load = F.least(F.octet_length("line") / _TILE_BYTES, F.lit(1))
    load = F.greatest(F.lit(1 / _TILE_LINES), size_load)
    link_fn = partial(_link_similar_lines, blocks=blocks, min_similarity=min_similarity)

    def find_links(rows: DataFrame, compare_all: Column | bool) -> DataFrame:
        return _compute_links(
            assign_tiles(rows, F.col("first"), load, meets_all=compare_all),
            link_fn,
            n_passes,
        )

    initial_links = find_links(candidates, False).union(known_links)
    clusters = connected_components(initial_links).toDF("first", "earliest")
    bucket_loads = candidates.groupBy("bucket").agg(F.sum(load).alias("load"))
    oversized_buckets = materialize_with_stats(
        bucket_loads.filter(F.col("load") >= 2).drop("load"), settle
    )
    if not oversized_buckets.count:
        return clusters
    members = _flag_outside_largest_cluster(
        lookup_join(candidates, oversized_buckets, ["bucket"]), clusters
    )
    additional_links = find_links(members, F.col("outside"))
    return connected_components(clusters.union(additional_links)).toDF(
        *clusters.columns
    )


def _flag_outside_largest_cluster(
    candidates: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Add an ``outside`` flag marking candidates that are not in their bucket's largest cluster."""
    members = settle(candidates.join(clusters, "first", "left"))
    cluster_sizes = (
        members.dropna(subset="earliest").groupBy("bucket", "earliest").count()
    )
    largest_clusters = cluster_sizes.groupBy("bucket").agg(
        F.max_by("earliest", "count").alias("largest")
    )
    is_outside = F.coalesce(F.col("earliest") != F.col("largest"), F.lit(True)).alias(
        "outside"
    )
    members = lookup_join(members, largest_clusters, ["bucket"], "left")
    return settle(members.select(*candidates.columns, is_outside))


def _fingerprint_batches(batches: Batches, blocks: int) -> Batches:
    for batch in slice_by_text_size(batches, _BATCH_TEXT_BYTES):
        yield pa.concat_batches(
            [_fingerprint_lines(chunk, blocks) for chunk in slice_by_text_size([batch])]
        )


def _fingerprint_lines(docs: pa.RecordBatch, blocks: int) -> pa.RecordBatch:
    """Return a row with the digest and fingerprint of each line that has at least one word."""
    words = Words.of(docs["text"], _NORMALISATION_TABLE)
    newlines = np.flatnonzero(words.texts.data == ord("\n"))
    word_counts = np.diff(np.searchsorted(words.starts, newlines), prepend=0)
    line_indices = np.flatnonzero(word_counts)
    word_counts = word_counts[line_indices]
    doc_indices = words.texts.owners(newlines[line_indices])
    bounds = np.append(0, np.cumsum(word_counts))
    hashes = words.hashes.tobytes()
    digests = [
        xxh3_128_digest(hashes[start:end])
        for start, end in pairwise((8 * bounds).tolist())
    ]
    continuation_offsets = np.flatnonzero(words.texts.data & 0b11000000 == 0b10000000)
    continuation_counts = np.diff(
        np.searchsorted(continuation_offsets, newlines), prepend=0
    )[line_indices]
    lengths = (
        np.add.reduceat(words.lengths, bounds[:-1])
        + word_counts
        - 1
        - continuation_counts
    )
    return append_columns(
        docs.select(KEY_COLUMNS).take(doc_indices),
        line_no=(
            line_indices - np.searchsorted(newlines, words.texts.bounds)[doc_indices]
        ).astype(np.int32),
        digest=pa.array(digests, pa.binary()),
        print=_encode_fingerprints(
            compute_fingerprints(words, np.repeat(line_indices, word_counts), blocks)
        ),
        length=lengths.astype(np.int32),
        short=word_counts < MIN_WORDS_FOR_SEGMENTS,
    )


def _encode_fingerprints(
    prints: np.ndarray, bounds: np.ndarray | None = None
) -> pa.Array:
    """Encode one binary value per fingerprint, or per range between consecutive ``bounds``."""
    bounds = np.arange(len(prints) + 1) if bounds is None else bounds
    offsets = (bounds * BLOCK_BYTES * prints.shape[1]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(prints.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _decode_fingerprints(column: pa.Array, blocks: int) -> np.ndarray:
    return Texts.of(column).data.view(np.uint16).reshape(-1, blocks)


def _unpack_fingerprints(
    batch: pa.RecordBatch, blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all fingerprints in the batch and the source row index of each."""
    counts = pc.binary_length(batch["prints"]).to_numpy() // (BLOCK_BYTES * blocks)
    return _decode_fingerprints(batch["prints"], blocks), np.repeat(
        np.arange(len(batch)), counts
    )


def _assign_sub_buckets(batches: Batches, blocks: int, level: int) -> Batches:
    for batch in batches:
        fingerprints, row_indices = _unpack_fingerprints(batch, blocks)
        for selected, buckets in split_buckets(
            fingerprints, batch["bucket"].to_numpy()[row_indices], level
        ):
            order = np.argsort(buckets)
            bounds = run_bounds(buckets[order])
            packed = _encode_fingerprints(selected.take(order, axis=0), bounds)
            yield pa.record_batch(
                {"bucket": buckets[order[bounds[:-1]]], "prints": packed}
            )


def _match_fingerprints(batches: Batches, blocks: int) -> Batches:
    for tiles, bounds in rebatch_by_group(batches, *TILE_KEYS):
        fingerprints, row_indices = _unpack_fingerprints(tiles, blocks)
        buckets = tiles["bucket"].to_numpy()[row_indices]
        tile_ids = np.searchsorted(bounds, row_indices, "right")
        is_candidate = get_candidate_mask(fingerprints, buckets, tile_ids, _TILE_LINES)
        yield pa.record_batch(
            {
                "print": _encode_fingerprints(fingerprints[is_candidate]),
                "bucket": buckets[is_candidate],
            }
        )


def _link_similar_lines(
    batches: Batches, blocks: int, min_similarity: float
) -> Batches:
    for tiles, bounds in rebatch_by_group(batches, *TILE_KEYS):
        lines = normalise_lines(tiles["line"])
        fingerprints = _decode_fingerprints(tiles["print"], blocks)
        tile_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        pairs = find_similar_pairs(fingerprints, tiles["bucket"].to_numpy(), tile_ids)
        yield _verify_pairs(tiles, lines, pairs, min_similarity)


def _link_short_lines(batches: Batches, min_similarity: float) -> Batches:
    for tiles, bounds in rebatch_by_group(batches, *TILE_KEYS):
        for start, end in pairwise(bounds):
            tile = tiles.slice(start, end - start)
            in_home_bucket = tile["at_home"].to_numpy(zero_copy_only=False)
            if in_home_bucket.any():
                lines = normalise_lines(tile["line"])
                sides = tile["side"].to_numpy()
                yield _roots_to_links(
                    tile,
                    find_component_roots(lines, in_home_bucket, sides, min_similarity),
                )


def _verify_pairs(
    rows: pa.RecordBatch,
    lines: list[str],
    pairs: Iterable[tuple[np.ndarray, np.ndarray]],
    min_similarity: float,
) -> pa.RecordBatch:
    """Link candidate pairs that pass the edit distance check, skipping those already connected."""

    def is_similar(left_line: str, right_line: str) -> bool:
        max_edits = max_edit_distance(
            max(len(left_line), len(right_line)), min_similarity
        )
        return is_within_edit_distance(left_line, right_line, max_edits)

    roots = np.arange(len(rows))
    for left, right in pairs:
        unconnected = np.flatnonzero(roots[left] != roots[right])
        similar = [
            i for i in unconnected if is_similar(lines[left[i]], lines[right[i]])
        ]
        if similar:
            roots = union_find(roots, left[similar], right[similar])
    return _roots_to_links(rows, roots)


def _roots_to_links(rows: pa.RecordBatch, roots: np.ndarray) -> pa.RecordBatch:
    links = append_columns(rows.select(["first"]), root=rows["first"].take(roots))
    return links.filter(roots != np.arange(len(rows)))
