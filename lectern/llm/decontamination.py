"""Detect benchmark contamination in documents using a positional inverted index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.documents import (
    KEY_COLUMNS,
    to_keyed_rows,
    restore_columns,
    join_document_results,
)
from lectern.llm.phrase_index import (
    build_index,
    search_phrases,
    get_lookup_terms,
    word_count,
    tokenize,
)
from lectern.operators.joins import lookup_join
from lectern.plans.lineage import checkpoint, prevent_pushdown, scratch_tables, settle
from lectern.plans.sizes import Measured


def build_benchmark_ngrams(benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Return ``item_id`` and ``words`` for each distinct ``width``-word n-gram in an item's text.

    A shorter item produces a single n-gram, and an item with no words produces none.
    """
    n_words = F.size("all")
    starts = F.sequence(F.lit(1), F.greatest(n_words - width + 1, F.lit(1)))
    ngrams = F.transform(starts, lambda start: F.slice("all", start, width))
    return (
        benchmark.select(
            "item_id", prevent_pushdown(tokenize(F.col("text"))).alias("all")
        )
        .filter(n_words > 0)
        .select("item_id", F.explode(ngrams).alias("words"))
        .distinct()
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    slop: int = 0,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return the document key, ``doc_id``, ``item_id`` and ``positions`` of each n-gram match.

    A match may contain up to ``slop`` extra words between those of the n-gram. Pass a stored
    document ``index`` to reuse it across benchmarks; otherwise one is built.
    """
    ngrams = checkpoint(build_benchmark_ngrams(benchmark, width))
    use_bigrams = False
    with scratch_tables(docs.sparkSession) as store:
        if index is None:
            terms, use_bigrams = _terms_to_index(ngrams, slop)
            index = store(build_index(docs, terms, use_bigrams))
        matches = settle(search_phrases(index, docs, ngrams, slop, paired=use_bigrams))
    return lookup_join(matches, ngrams, ["words"]).select(
        *KEY_COLUMNS, "doc_id", "item_id", "positions"
    )


def measure_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, matched word count ``n_hit`` and ``item_ids``.

    Null text has no words. Duplicate rows get the same result, while different texts with the same
    or a null id are measured separately. Other columns are dropped. Item ids are deduplicated; an
    item with a null id counts towards ``n_hit`` but is omitted from ``item_ids``.
    """
    hits = matches.select(
        *KEY_COLUMNS, "item_id", F.explode("positions").alias("position")
    )
    hit_stats = hits.groupBy(*KEY_COLUMNS).agg(
        F.size(F.collect_set("position")).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    word_counts = to_keyed_rows(docs).select(
        *KEY_COLUMNS, "doc_id", word_count(F.col("text")).alias("n_words")
    )
    return join_document_results(checkpoint(word_counts), hit_stats).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the unmatched rows of ``docs`` unchanged, including those with null or empty text."""
    matched_keys = matches.select(*KEY_COLUMNS, F.lit(True).alias("hit")).distinct()
    return restore_columns(
        join_document_results(to_keyed_rows(docs), matched_keys).filter(
            F.col("hit").isNull()
        ),
        docs,
    )


def _terms_to_index(ngrams: DataFrame, slop: int) -> tuple[Measured, bool]:
    """Return the lookup terms for the n-grams and whether those terms are bigrams.

    Falls back to single words if the bigrams are too many to broadcast, since they would then
    double the size of the index instead of reducing it.
    """
    if slop == 0 and (bigrams := get_lookup_terms(ngrams, paired=True)).is_small:
        return bigrams, True
    return get_lookup_terms(ngrams), False
