"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lectern.llm.batches import Batches, append_columns, slice_by_text_size
from lectern.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    rank_to_id,
    to_keyed_rows,
    to_valid_utf8_rows,
    restore_columns,
    join_document_results,
)
from lectern.llm.links import node_aggregates, compute_verified_links, with_clusters
from lectern.llm.minhash import (
    Banding,
    band_hashes,
    hash_ngram_sets,
    jaccard_matrix,
    plan_banding,
)
from lectern.llm.tiles import assign_tiles
from lectern.operators.joins import lookup_join
from lectern.plans.lineage import scratch_tables, settle
from lectern.plans.sizes import materialize_with_stats

_BLOCK_TEXTS = 512
_BLOCK_BYTES = 4 << 20


def find_near_duplicate_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    gram_size: int = 5,
    recall: float = 0.9999,
    max_hashes: int = 192,
    block_texts: int = _BLOCK_TEXTS,
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``class_id``, ``n_links`` and ``kept`` flag.

    Two rows are linked if their sets of ``gram_size``-word n-grams have a Jaccard similarity of at
    least ``threshold``, ignoring case and ASCII punctuation. Candidate pairs share a MinHash band
    and are verified against the full sets. Band and row counts are chosen to find a pair at the
    threshold with probability ``recall``. ``n_links`` counts the other directly linked rows. Each
    connected component forms a cluster: ``class_id`` is its lowest id, and its earliest document
    is kept.

    A text with fewer than ``gram_size`` words is a single n-gram. Texts that are null or have no
    words are never linked. Duplicate rows are linked to each other and get the same result. Ties
    on id are broken by text hash, and null ids sort last. Other columns are dropped. Identical
    sets are compared once, and buckets with more than ``block_texts`` texts are compared in tiles.
    """
    texts = to_valid_utf8_rows(docs)
    signature_fn = partial(
        _compute_signatures,
        gram_size=gram_size,
        banding=plan_banding(threshold, recall, max_hashes),
    )
    schema = f"{KEY_SCHEMA}, doc_id long, bytes int, digest binary, bands array<long>"
    with scratch_tables(docs.sparkSession) as store:
        signatures = store(
            texts.withColumn("bytes", F.octet_length("text")).mapInArrow(
                signature_fn, schema
            )
        )
        signature_aggs = [
            F.max("bytes").alias("bytes"),
            F.first("bands").alias("bands"),
        ]
        valid_signatures = signatures.filter(F.col("digest").isNotNull())
        nodes = store(
            valid_signatures.groupBy("digest").agg(*node_aggregates(), *signature_aggs)
        )

        assignments = _assign_candidate_buckets(nodes).join(
            nodes.select("node", "copies", "bytes"), "node"
        )
        assignments = materialize_with_stats(assignments.select("node.*", "*"), settle)
        candidates = (
            texts.drop("doc_id")
            .join(assignments.hinted(), KEY_COLUMNS)
            .drop(*KEY_COLUMNS)
            .distinct()
        )
        bucket = F.explode("buckets").alias("bucket")
        block_fraction = F.greatest(
            F.lit(1 / block_texts), F.least(F.col("bytes") / _BLOCK_BYTES, F.lit(1))
        )
        sizes = assignments.rows.select("bytes", bucket)
        tiles = assign_tiles(
            candidates.select("*", bucket), F.col("node"), block_fraction, sizes
        )
        verify_fn = partial(
            _meets_jaccard_threshold, gram_size=gram_size, threshold=threshold
        )
        links = compute_verified_links(tiles, verify_fn)

        clustered = with_clusters(
            signatures.select(*KEY_COLUMNS, "doc_id", "digest"), nodes, links
        )
        class_id = rank_to_id(F.col("head.rank")).alias("class_id")
        is_representative = (F.col("head") == F.struct(*KEY_COLUMNS)).alias("kept")
        return settle(
            clustered.select(
                *KEY_COLUMNS, "doc_id", class_id, "n_links", is_representative
            )
        )


def keep_one_per_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`find_near_duplicate_documents`, unchanged.

    Rows with the same id and text are deduplicated, keeping the one whose other columns sort first
    when cast to a string.
    """
    dropped_keys = (
        clusters.filter(~F.col("kept"))
        .select(*KEY_COLUMNS, F.lit(True).alias("dropped"))
        .distinct()
    )
    rows = join_document_results(
        to_keyed_rows(docs).drop("doc_id"), dropped_keys
    ).filter(F.col("dropped").isNull())
    first_row = F.min_by(F.struct("text", "rest"), F.col("rest").cast("string"))
    return restore_columns(
        rows.groupBy(*KEY_COLUMNS).agg(first_row.alias("one")).select("one.*"), docs
    )


def _assign_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Assign comparison ``buckets`` to each ``node`` that shares a band with another node.

    Near duplicates share most bands, so sending their texts to every band would multiply the
    shuffle size. Instead, each node gets a primary bucket (``home``): the minimum node hash within
    two hops over shared bands. Nodes with the same primary bucket are compared there, and a band
    needs its own bucket only if its members' primary buckets differ. Primary bucket ids sort below
    all band ids, so a pair that shares a primary bucket is counted there.
    """
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket").count().filter(F.col("count") > 1).drop("count")
    )
    members = lookup_join(
        members, materialize_with_stats(shared_buckets, settle), ["bucket"]
    )
    members = settle(members.withColumn("home", F.xxhash64("node").bitwiseOR(-(2**63))))
    for _ in range(2):
        bucket_minima = members.groupBy("bucket").agg(F.min("home").alias("lowest"))
        members = settle(
            lookup_join(members, bucket_minima, ["bucket"])
            .groupBy("node")
            .agg(
                F.min("lowest").alias("home"), F.collect_list("bucket").alias("buckets")
            )
            .select("node", "home", F.explode("buckets").alias("bucket"))
        )
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("home") != F.max("home")).alias("mixed")
    )
    required_buckets = F.collect_list(F.when(F.col("mixed"), F.col("bucket")))
    return (
        lookup_join(members, bucket_flags.filter("mixed"), ["bucket"], "left")
        .groupBy("node")
        .agg(F.array_append(required_buckets, F.min("home")).alias("buckets"))
    )


def _compute_signatures(batches: Batches, gram_size: int, banding: Banding) -> Batches:
    for batch in slice_by_text_size(batches):
        ngram_sets = hash_ngram_sets(batch["text"], gram_size)
        digests = [
            xxh3_128_digest(ngrams) if len(ngrams) else None for ngrams in ngram_sets
        ]
        yield append_columns(
            batch.drop_columns("text"),
            digest=pa.array(digests, pa.binary()),
            bands=pa.array(
                list(band_hashes(ngram_sets, banding)), pa.list_(pa.int64())
            ),
        )


def _meets_jaccard_threshold(
    tile: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
    gram_size: int,
    threshold: float,
) -> np.ndarray:
    return (
        jaccard_matrix(hash_ngram_sets(tile["text"], gram_size), left, right)
        >= threshold
    )
