"""Catalogue topic modelling with probabilistic latent semantic analysis (Hofmann, 1999).

The model consists of two tables of expected counts: lesson-topic and keyword-topic. Each
expectation-maximisation (EM) iteration distributes every lesson-keyword count across the topics,
then aggregates by lesson and by keyword. Every iteration uses all keywords and all lessons, and
the model is never collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import lookup_join
from lectern.operators.ranking import desc_rounded, get_top_n_per_group
from lectern.subtitles.boring import keywords
from lectern.subtitles.topic_tiles import PRIOR, compute_expected_counts
from lectern.subtitles.words import count_words

WORDS_PER_LABEL = 8


def compute_topic_distributions(
    lines: DataFrame,
    stop_words: DataFrame,
    topics: int,
    passes: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Compute each lesson's ``share`` of every topic, labelled with the topic's ``topic_words``.

    A lesson's shares sum to 1. Lessons with no keywords get the uniform prior distribution.
    """

    def random_weight(topic: Column) -> Column:
        return 1.0 + F.pmod(F.xxhash64("file_id", topic, F.lit(seed)), F.lit(1000))

    initial_weights = F.transform(F.lit(list(range(topics))), random_weight)
    model = compute_expected_counts(
        keywords(count_words(lines, "file_id"), stop_words),
        initial_weights,
        topics,
        passes,
    )
    share = (F.col("count") + PRIOR) / (F.col("spoken") + topics * PRIOR)
    lesson_topic_counts = (
        lines.select("file_id")
        .distinct()
        .join(model, "file_id", "left")
        .withColumn("counts", F.coalesce("counts", F.array_repeat(F.lit(0.0), topics)))
        .select("file_id", *_explode_topic_counts())
    )
    label = F.coalesce("topic_words", F.array()).alias("topic_words")
    labelled = lookup_join(
        lesson_topic_counts, _build_topic_labels(model), ["topic"], "left"
    )
    return labelled.select("file_id", "topic", share.alias("share"), label)


def _topic_totals(model: DataFrame) -> Column:
    return model.filter("file_id IS NULL AND word IS NULL").select("counts").scalar()


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _explode_topic_counts() -> list[Column]:
    """Explode ``counts`` into ``topic`` and ``count``, with the array's sum as ``spoken``."""
    return [
        _array_sum(F.col("counts")).alias("spoken"),
        F.posexplode("counts").alias("topic", "count"),
    ]


def _build_topic_labels(model: DataFrame) -> DataFrame:
    """Return each ``topic``'s most distinctive words in the catalogue as ``topic_words``."""
    baseline_count = (
        F.col("spoken") * F.col("of_all")[F.col("topic")] / _array_sum(F.col("of_all"))
    )
    score = F.col("count") * F.log(F.col("count") / baseline_count)
    scored = (
        model.filter(F.col("word").isNotNull())
        .withColumn("of_all", _topic_totals(model))
        .select("word", "of_all", *_explode_topic_counts())
        .select("topic", "word", score.alias("score"))
    )
    top_words = get_top_n_per_group(
        scored, ["topic"], [desc_rounded("score"), "word"], WORDS_PER_LABEL
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("position", "word")))
    return top_words.groupBy("topic").agg(sorted_words["word"].alias("topic_words"))
