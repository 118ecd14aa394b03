"""A positional inverted index with phrase and proximity search, using built-in Spark functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.documents import KEY_COLUMNS, to_keyed_rows, join_document_results
from lectern.operators.joins import lookup_join, prefilter_by_keys
from lectern.plans.lineage import prevent_pushdown, settle
from lectern.plans.sizes import Measured, materialize_with_stats

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_ANY_CASE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def tokenize(text: Column) -> Column:
    """Split text into runs of ASCII alphanumerics and non-ASCII characters, lowercasing only A-Z."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(translated)
    return F.regexp_extract_all(
        F.coalesce(lowercased, F.lit("")), F.lit(WORD_PATTERN), 0
    )


def word_count(text: Column) -> Column:
    """Count the words :func:`tokenize` would return, without building the array."""
    return F.regexp_count(
        F.coalesce(text, F.lit("")), F.lit(_ANY_CASE_WORD_PATTERN)
    ).cast("long")


def get_lookup_terms(phrases: DataFrame, paired: bool = False) -> Measured:
    """Return each distinct ``term`` needed to look up the phrases' ``words`` in an index."""
    return materialize_with_stats(
        _phrase_terms(phrases.select("words"), paired).select("term").distinct()
    )


def build_index(
    docs: DataFrame, terms: Measured | None = None, paired: bool = False
) -> DataFrame:
    """Build postings with each word's ``term``, document key and zero-based ``position``.

    A term is the hash of a word. The index is partitioned by document and sorted by term within
    each partition, so building it needs no shuffle and frequent words are spread across all
    partitions. Once written to Parquet, it can be reused for any number of searches. If ``terms``
    is given, other terms may be omitted, so the index supports only phrases with those terms.

    A ``paired`` index also stores each bigram as a term, at the position of its first word. Its
    posting list is far shorter than either word's, but supports only searches without slop.
    """
    words = _explode_words(
        to_keyed_rows(docs).select(*KEY_COLUMNS, tokenize(F.col("text")).alias("words"))
    )
    term = F.xxhash64("word")
    if paired:
        bigram = F.when(F.col("next").isNotNull(), F.xxhash64("word", "next"))
        term = F.explode(F.array(term, bigram))
    postings = words.select(term.alias("term"), *KEY_COLUMNS, "position").filter(
        F.col("term").isNotNull()
    )
    if terms is not None:
        postings = prefilter_by_keys(postings, terms, ["term"])
    return postings.sortWithinPartitions("term")


def search_phrases(
    index: DataFrame,
    docs: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    probes: int = 3,
    paired: bool = False,
) -> DataFrame:
    """Return the document key, ``doc_id``, ``words`` and ``positions`` of every phrase match.

    A match contains the phrase's ``words`` in order, with at most ``slop`` intervening words in
    total; each word matches at its earliest possible position. The posting lists of a phrase's
    ``probes`` rarest terms are shifted by their offsets and intersected. The few remaining
    candidates are verified against the documents, which gives exact results without shuffling
    the long posting lists of common words. ``probes`` therefore affects only performance.
    Duplicate phrases or rows match once, and empty phrases never match.

    Set ``paired`` if the index was built with it, to get the same matches from shorter lists.
    """
    if slop < 0 or not 1 <= probes <= 63:
        raise ValueError("slop must not be negative, and probes must be from 1 to 63.")
    if paired and slop:
        raise ValueError("Pairs of adjacent words cannot serve a search with slop.")
    distinct_phrases = phrases.select("words").filter(F.size("words") > 0).distinct()
    phrases_with_ids = materialize_with_stats(
        distinct_phrases.withColumn("phrase", F.monotonically_increasing_id())
    )
    candidates = _intersect_postings(
        index, _rarest_terms(index, phrases_with_ids.rows, probes, paired), slop
    )
    candidate_spans = F.collect_list(F.struct("phrase", "start", "length")).alias(
        "places"
    )

    def add_passage(span: Column) -> Column:
        return span.withField(
            "passage", F.slice("all", span.start + 1, span.length + slop)
        )

    passages = settle(
        join_document_results(
            to_keyed_rows(docs),
            candidates.groupBy(*KEY_COLUMNS).agg(candidate_spans),
            "inner",
        )
        .withColumn("all", prevent_pushdown(tokenize(F.col("text"))))
        .select(*KEY_COLUMNS, "doc_id", F.inline(F.transform("places", add_passage)))
        .distinct()
    )
    offsets = _earliest_offsets(F.col("words"), F.col("passage"))
    positions = F.transform("offsets", lambda offset: F.col("start") + offset)
    return (
        lookup_join(passages, phrases_with_ids, ["phrase"])
        .withColumn("offsets", prevent_pushdown(offsets))
        .filter((F.size("offsets") == F.col("length")) & (F.get("offsets", 0) == 0))
        .select(*KEY_COLUMNS, "doc_id", "words", positions.alias("positions"))
    )


def _explode_words(rows: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per ``word``, with its ``position`` and the ``next`` word."""
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.arrays_zip(F.col("words").alias("word"), next_words.alias("next"))
    exploded = rows.select("*", F.posexplode(bigrams).alias("position", "adjacent"))
    return exploded.select(*rows.drop("words").columns, "position", "adjacent.*")


def _phrase_terms(phrases: DataFrame, paired: bool) -> DataFrame:
    """Return one row per phrase and lookup ``term``, with its ``offset`` and phrase ``length``."""
    words = _explode_words(phrases.withColumn("length", F.size("words")))
    term = F.xxhash64("word")
    if paired:
        is_single_word = F.col("length") == 1
        words = words.filter(is_single_word | F.col("next").isNotNull())
        term = F.when(is_single_word, term).otherwise(F.xxhash64("word", "next"))
    return words.withColumn("term", term).withColumnRenamed("position", "offset")


def _rarest_terms(
    index: DataFrame, phrases: DataFrame, probes: int, paired: bool
) -> Measured:
    """Return the ``term`` and ``offset`` of the terms with the fewest postings per ``phrase``."""
    frequencies = (
        prefilter_by_keys(index, get_lookup_terms(phrases, paired), ["term"])
        .groupBy("term")
        .count()
    )
    terms = _phrase_terms(phrases, paired).select("phrase", "length", "offset", "term")
    sort_key = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "term")
    probe_terms = F.slice(F.sort_array(F.collect_list(sort_key)), 1, probes)
    return materialize_with_stats(
        lookup_join(terms, frequencies, ["term"], "left")
        .groupBy("phrase", "length")
        .agg(probe_terms.alias("rarest"))
        .filter(F.col("rarest")[0]["count"] > 0)
        .select(
            "phrase", "length", F.size("rarest").alias("lists"), F.posexplode("rarest")
        )
        .select(
            "phrase",
            "length",
            "lists",
            F.col("pos").alias("list"),
            "col.offset",
            "col.term",
        )
    )


def _intersect_postings(
    index: DataFrame, probe_terms: Measured, slop: int
) -> DataFrame:
    """Intersect the postings of each phrase's probe terms to find candidate ``start`` positions."""
    postings = prefilter_by_keys(
        index,
        materialize_with_stats(probe_terms.rows.select("term").distinct()),
        ["term"],
    )
    max_start = F.col("position") - F.col("offset")
    return (
        lookup_join(postings, probe_terms, ["term"])
        .withColumn("start", F.explode(F.sequence(max_start - slop, max_start)))
        .filter(F.col("start") >= 0)
        .groupBy(*KEY_COLUMNS, "phrase", "start", "length", "lists")
        .agg(F.bit_or(F.expr("shiftleft(1L, list)")).alias("found"))
        .filter(F.bit_count("found") == F.col("lists"))
    )


def _earliest_offsets(words: Column, passage: Column) -> Column:
    """Greedily match the words in order and return the passage offsets of those that match."""

    def match_next_word(offsets: Column, offset: Column) -> Column:
        is_match = F.get(passage, offset) == F.get(words, F.size(offsets))
        return F.when(is_match, F.array_append(offsets, offset)).otherwise(offsets)

    return F.aggregate(
        F.sequence(F.lit(0), F.size(passage) - 1),
        F.array().cast("array<int>"),
        match_next_word,
    )
