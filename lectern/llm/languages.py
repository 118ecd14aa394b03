"""Language identification: predict the language whose model encodes a text in the fewest bits."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.batches import Batches, Texts, slice_by_text_size
from lectern.llm.documents import to_keyed_rows, restore_columns
from lectern.llm.ppm import (
    MAX_ORDER,
    ContextLevel,
    byte_grams,
    code_lengths,
    build_context_tree,
)
from lectern.operators.joins import lookup_join
from lectern.plans.sizes import materialize_with_stats

UNDETERMINED = "und"
MAX_LANGUAGES = 5000

_SAMPLING_HASH_RANGE = 1 << 53
# Text size per scoring batch. Each distinct n-gram is scored only once per batch.
_SCORING_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """One byte-level context tree of the given ``order`` per language, sorted by language name."""

    order: int
    trees: dict[str, list[ContextLevel]]


def fit_languages(
    labelled_docs: DataFrame, order: int = 3, training_bytes: int = 8 << 20
) -> LanguageModel:
    """Fit one context tree per language from the rows that have both ``lang`` and ``text``.

    Training uses a sample of whole texts. The ``training_bytes`` budget is split evenly across
    languages, and each exceeds its budget by at most one text. This bounds the size of the model,
    which is all that is collected to the driver. Sampling is hash-based, so it does not depend on
    row order, and duplicate texts count once. With no labelled text, the model is empty. More than
    ``MAX_LANGUAGES`` distinct labels raise ``ValueError``, as they cannot plausibly be languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}, not {order}.")
    counts = (
        _training_sample(labelled_docs, training_bytes)
        .mapInArrow(
            partial(_count_grams, order=order), "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    trees = {}
    for language in sorted(counts["lang"].unique().to_pylist()):
        language_counts = counts.filter(pc.field("lang") == language)
        trees[language] = build_context_tree(
            language_counts["gram"].to_numpy(),
            language_counts["count"].to_numpy(),
            order,
        )
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte``.

    Predictions use only the text. ``score`` is the posterior probability of the predicted language
    under a uniform prior. ``bits_per_byte`` is its code length, which is high for text unlike any
    known language. Ties are broken by language name. If the text is null or has no letters, or the
    model is empty, the result is ``und`` with a score of 0 and null ``bits_per_byte``. Duplicate
    rows get the same result. Other columns are dropped.
    """
    return _with_language_predictions(to_keyed_rows(docs), model).select(
        "doc_id", "lang_pred", "score", "bits_per_byte"
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows of ``docs`` that meet both ``min_score`` and ``max_bits_per_byte``.

    The default of 8 bits per byte is the size of uncompressed text. Texts that are null or have no
    letters are always dropped. If the model is empty, all other rows are kept.
    """
    if not model.trees:
        return restore_columns(to_keyed_rows(docs).filter(_has_letter()), docs)
    is_confident = (F.col("score") >= min_score) & (
        F.col("bits_per_byte") <= max_bits_per_byte
    )
    return restore_columns(
        _with_language_predictions(to_keyed_rows(docs), model).filter(is_confident),
        docs,
    )


def _training_sample(labelled_docs: DataFrame, training_bytes: int) -> DataFrame:
    text_bytes = F.octet_length("text")
    sample_hash = F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_HASH_RANGE))
    texts = labelled_docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    texts = texts.filter(F.col("lang").isNotNull() & (text_bytes > 0))
    distinct_bytes = (F.approx_count_distinct(sample_hash) * F.avg(text_bytes)).alias(
        "supply"
    )
    language_stats = materialize_with_stats(
        texts.groupBy("lang").agg(
            distinct_bytes, F.min(sample_hash).alias("first_ticket")
        )
    )
    if language_stats.count > MAX_LANGUAGES:
        raise ValueError(
            f"The labels name {language_stats.count} languages; {MAX_LANGUAGES} is the most."
        )
    language_budget = training_bytes / max(1, language_stats.count)
    # Pre-sample about twice the budget to bound the input to the running sum below.
    is_sampled = sample_hash / _SAMPLING_HASH_RANGE < 2 * language_budget / F.col(
        "supply"
    )
    language_window = Window.partitionBy("lang").orderBy(sample_hash, "text")
    return (
        lookup_join(texts, language_stats, ["lang"])
        .filter(is_sampled | (sample_hash == F.col("first_ticket")))
        .select("lang", "text")
        .distinct()
        .withColumn("before", F.sum(text_bytes).over(language_window) - text_bytes)
        .filter(F.col("before") < language_budget)
        .select("lang", "text")
    )


def _count_grams(batches: Batches, order: int) -> Batches:
    for batch in slice_by_text_size(batches):
        for language in batch["lang"].unique():
            texts = Texts.of(batch["text"].filter(pc.equal(batch["lang"], language)))
            ngrams, counts = np.unique(byte_grams(texts, order), return_counts=True)
            languages = pa.repeat(language, len(ngrams))
            yield pa.record_batch({"lang": languages, "gram": ngrams, "count": counts})


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _with_language_predictions(rows: DataFrame, model: LanguageModel) -> DataFrame:
    # Use plain tuples so the broadcast can be unpickled on workers without this library.
    plain_trees = [[tuple(level) for level in tree] for tree in model.trees.values()]
    broadcast_trees = rows.sparkSession.sparkContext.broadcast(plain_trees)
    order = model.order

    @F.arrow_udf("array<double>")
    def code_lengths_udf(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _compute_code_lengths(column, broadcast_trees, order) for column in columns
        )

    bits = F.col("bits")
    min_bits = F.array_min("bits")
    has_prediction = _has_letter() & (F.size(bits) > 0)
    languages = F.lit(list(model.trees)).cast("array<string>")
    best_language = F.element_at(
        languages, F.array_position(bits, min_bits).cast("int")
    )
    normalizer = F.aggregate(
        bits, F.lit(0.0), lambda acc, x: acc + F.pow(2.0, min_bits - x)
    )
    # Marked as nondeterministic only so that filtering on the score does not re-evaluate the UDF.
    return rows.withColumn(
        "bits", code_lengths_udf.asNondeterministic()("text")
    ).withColumns(
        {
            "lang_pred": F.when(has_prediction, best_language).otherwise(UNDETERMINED),
            "score": F.when(has_prediction, 1 / normalizer).otherwise(0.0),
            "bits_per_byte": F.when(has_prediction, min_bits / F.octet_length("text")),
        }
    )


def _compute_code_lengths(
    column: pa.Array, broadcast_trees: Broadcast, order: int
) -> pa.Array:
    """Compute each text's code length in bits under each language's context tree."""
    trees = [[ContextLevel(*level) for level in tree] for tree in broadcast_trees.value]
    results = []
    for batch in slice_by_text_size(
        [pa.record_batch({"text": column})], _SCORING_BATCH_SIZE
    ):
        texts = Texts.of(batch["text"])
        ngrams = pa.array(byte_grams(texts, order)).dictionary_encode()
        unique_ngrams = ngrams.dictionary.to_numpy()
        ngram_indices = ngrams.indices.to_numpy().astype(np.intp)
        nonempty_rows = np.flatnonzero(np.diff(texts.bounds))
        bits = np.zeros((len(batch), len(trees)))
        for tree_index, tree in enumerate(trees):
            byte_code_lengths = code_lengths(tree, unique_ngrams)[ngram_indices]
            bits[nonempty_rows, tree_index] = np.add.reduceat(
                byte_code_lengths, texts.bounds[nonempty_rows]
            )
        results += bits.tolist()
    return pa.array(results, pa.list_(pa.float64()))
