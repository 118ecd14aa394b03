"""Predict which course a lesson belongs to from its words.

Lessons and courses are TF-IDF vectors over all their words, stored as tables. Each lesson is
assigned to the candidate course with the highest cosine similarity. To avoid comparing a lesson
with the whole catalogue, both are hashed into an LSH forest (Bawa, Condie and Ganesan, 2005). Each
tree contributes the courses in the lesson's deepest non-empty bucket as candidates, which are then
scored exactly.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.text import has_letter
from lectern.operators.joins import lookup_join
from lectern.operators.ranking import desc_rounded, get_top_n_per_group
from lectern.plans.lineage import checkpoint, union_sequentially, settle
from lectern.plans.settings import settings
from lectern.plans.sizes import Measured, materialize_with_stats, choose_num_partitions
from lectern.subtitles.words import count_words

NUM_TREES = 32
TREE_DEPTH = 4

_HASH_RANGE = 1 << 52
_MIN_BLOCK_WEIGHTS = 20_000
_MAX_BLOCK_WEIGHTS = 1_500_000
# Lets a join skip the shuffle when both sides are co-partitioned on one of the join keys.
_COPARTITIONED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false"
}


def get_lesson_labels(lines: DataFrame, is_held_out: Column) -> DataFrame:
    """Return each file's lowest ``course_id`` and its ``held_out`` and ``mixed`` flags.

    ``is_held_out`` is a predicate on ``file_id``. Unlabelled files are always held out. A file is
    ``mixed`` if its lines have conflicting course IDs.
    """
    files = (
        lines.select("file_id", "course_id")
        .distinct()
        .groupBy("file_id")
        .agg(F.min("course_id").alias("course_id"), (F.count("*") > 1).alias("mixed"))
    )
    return checkpoint(
        files.withColumn("held_out", F.col("course_id").isNull() | is_held_out)
    )


@dataclass(frozen=True)
class CourseModel:
    """The IDF (``rarity``) of each ``word`` and its ``weight`` in each course's unit vector."""

    rarities: Measured
    courses: DataFrame


def train(course_word_counts: DataFrame) -> CourseModel:
    """Fit the model on materialized word counts (``total`` per ``course_id`` and ``word``).

    Courses with identical counts are deduplicated to the lowest ID, since it would win every tie.
    """
    num_courses = course_word_counts.select("course_id").distinct().count()
    idf = F.log((num_courses + 1) / F.count("*")).alias("rarity")
    idf_table = materialize_with_stats(
        course_word_counts.groupBy("word").agg(idf), settle
    )
    weights = settle(
        _with_tfidf_weights(course_word_counts, idf_table).select(
            "course_id", "word", "total", "weight"
        )
    )
    norms = (
        weights.groupBy("course_id")
        .agg(
            F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"),
            F.bit_xor(F.xxhash64("word", "total")).alias("content"),
        )
        .groupBy("content")
        .agg(F.min("course_id").alias("course_id"), F.min("length").alias("length"))
    )
    normalized_weight = (F.col("weight") / F.col("length")).alias("weight")
    courses = lookup_join(weights, norms, ["course_id"]).select(
        "course_id", "word", normalized_weight
    )
    return CourseModel(idf_table, _partition_by_vector(courses, "course_id"))


def classify(counts: DataFrame, model: CourseModel) -> DataFrame:
    """Predict each file's course from rows of ``file_id``, ``word`` and ``total``.

    Files with no candidate course are omitted.
    """
    weights = _with_tfidf_weights(counts, model.rarities).select(
        "file_id", "word", "weight"
    )
    lessons = _partition_by_vector(weights, "file_id")
    scores = _score_candidates(
        lessons, candidate_courses(lessons, model), model.courses
    )
    return _select_best_course(scores).select(
        "file_id", F.col("course_id").alias("predicted_course_id")
    )


def _partition_by_vector(weights: DataFrame, id_col: str) -> DataFrame:
    """Materialize the weights partitioned by vector, so partial aggregation shrinks shuffles."""
    return settle(weights.hint("rebalance", id_col))


def _select_best_course(scores: DataFrame) -> DataFrame:
    top_scores = get_top_n_per_group(
        scores, ["file_id"], [desc_rounded("score"), "course_id"], 1
    )
    return top_scores.drop("position")


def _score_candidates(
    lessons: DataFrame, candidates: DataFrame, courses: DataFrame
) -> DataFrame:
    """Score all candidates exactly, and return at least the best ``score`` of each lesson.

    Courses are partitioned into task-sized blocks, which are processed in sequential batches. Each
    lesson is shuffled as a single row to every block that holds one of its candidates. Its words
    are paired with those candidates within the task, so the pairs are neither shuffled nor stored.
    """
    spark = courses.sparkSession
    num_weights = courses.count()
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(
        choose_num_partitions(spark, num_weights, _MIN_BLOCK_WEIGHTS), num_cores
    )
    num_batches = max(1, math.ceil(num_weights / _MAX_BLOCK_WEIGHTS / num_partitions))
    block_id = F.pmod(F.xxhash64("course_id"), F.lit(num_batches * num_partitions))
    block_cols = {
        "turn": F.floor(block_id / num_partitions),
        "task": (block_id % num_partitions).cast("int"),
    }
    vectors = lessons.groupBy("file_id").agg(
        *[F.collect_list(name).alias(name) for name in ("word", "weight")]
    )
    block_candidates = (
        candidates.withColumns(block_cols)
        .repartition("file_id")
        .groupBy("file_id", *block_cols)
    )
    block_candidates = block_candidates.agg(
        F.collect_list("course_id").alias("courses")
    )
    target_blocks = block_candidates.groupBy("file_id").agg(
        F.collect_list(F.struct(*block_cols, "courses")).alias("to")
    )
    lesson_blocks = settle(vectors.join(target_blocks.hint("merge"), "file_id")).select(
        "*", F.inline("to")
    )
    course_blocks = courses.withColumns(block_cols).withColumnRenamed(
        "weight", "in_course"
    )

    def score_batch(batch_id: int) -> DataFrame:
        batch_lessons, batch_courses = (
            df.filter(F.col("turn") == batch_id)
            .drop("turn")
            .repartitionById(num_partitions, "task")
            for df in (lesson_blocks.drop("to"), course_blocks)
        )
        return _select_best_course(
            batch_lessons.select(
                "task", "file_id", "courses", F.inline(F.arrays_zip("word", "weight"))
            )
            .withColumn("course_id", F.explode("courses"))
            .join(batch_courses.hint("shuffle_hash"), ["task", "course_id", "word"])
            .groupBy("file_id", "course_id")
            .agg(F.sum(F.col("weight") * F.col("in_course")).alias("score"))
        )

    with settings(spark, _COPARTITIONED_JOIN_SETTINGS):
        return union_sequentially(map(score_batch, range(num_batches)))


def candidate_courses(lessons: DataFrame, model: CourseModel) -> DataFrame:
    """Return the candidate pairs of ``file_id`` and ``course_id`` to score.

    In addition to its LSH candidates, each lesson gets the winner of a weighted vote in which every
    word votes for the course where its weight is highest. This guarantees a candidate for any
    lesson with at least one in-vocabulary word.
    """
    course_buckets = settle(
        _assign_lsh_buckets(model.courses, "course_id").drop("tree", "depth")
    )
    lesson_buckets = settle(_assign_lsh_buckets(lessons, "file_id"))
    deepest_buckets = (
        lookup_join(
            lesson_buckets, course_buckets.select("bucket").distinct(), ["bucket"]
        )
        .groupBy("file_id", "tree")
        .agg(F.max_by("bucket", "depth").alias("bucket"))
    )
    lsh_candidates = lookup_join(deepest_buckets, course_buckets, ["bucket"])

    weight_order = [desc_rounded("weight"), "course_id"]
    top_course_per_word = get_top_n_per_group(
        model.courses, ["word"], weight_order, 1
    ).select("word", "course_id")
    votes = lookup_join(lessons, top_course_per_word, ["word"]).groupBy(
        "file_id", "course_id"
    )
    vote_candidates = get_top_n_per_group(
        votes.agg(F.sum("weight").alias("weight")), ["file_id"], weight_order, 1
    )
    pair_cols = ["file_id", "course_id"]
    return (
        lsh_candidates.select(*pair_cols)
        .union(vote_candidates.select(*pair_cols))
        .distinct()
    )


def _with_tfidf_weights(counts: DataFrame, idf_table: Measured) -> DataFrame:
    weight = F.log1p("total") * F.col("rarity")
    return lookup_join(counts, idf_table, ["word"]).withColumn("weight", weight)


def _assign_lsh_buckets(weights: DataFrame, id_col: str) -> DataFrame:
    """Return each vector's ``bucket`` at each ``depth`` of each ``tree``.

    Uses weighted MinHash (Moulton and Jiang, 2018): each level samples one of the vector's words
    with probability proportional to its squared weight. All vectors share the same random numbers,
    so similar vectors tend to sample the same words. A bucket ID hashes the words sampled up to
    its depth.
    """

    def sample_term(level: int) -> Column:
        hash_value = F.pmod(
            F.xxhash64("term", F.col("tree") * TREE_DEPTH + level), F.lit(_HASH_RANGE)
        )
        sampling_key = -F.log((hash_value + 1) / _HASH_RANGE) / (
            F.col("weight") * F.col("weight")
        )
        return F.min_by("term", sampling_key).alias(f"level_{level}")

    level_cols = [f"level_{level}" for level in range(TREE_DEPTH)]
    prefix_hashes = [
        F.xxhash64("tree", *level_cols[: depth + 1]) for depth in range(TREE_DEPTH)
    ]
    tree_id = F.explode(F.sequence(F.lit(0), F.lit(NUM_TREES - 1))).alias("tree")
    return (
        weights.withColumn("term", F.xxhash64("word"))
        .select(id_col, "term", "weight", tree_id)
        .groupBy(id_col, "tree")
        .agg(*map(sample_term, range(TREE_DEPTH)))
        .select(
            id_col,
            "tree",
            F.posexplode(F.array(*prefix_hashes)).alias("depth", "bucket"),
        )
    )


def predict_held_out(
    lines: DataFrame, files: DataFrame, is_held_out: Column
) -> DataFrame:
    """Return the actual and predicted course of each held-out file, training on all other files.

    Files with no in-vocabulary words fall back to the course with the most training files.
    """
    # Only the few mixed files need a course lookup, which avoids shuffling the text.
    corrections = files.filter("mixed").select(
        "file_id", F.col("course_id").alias("corrected")
    )
    course_id = F.coalesce("corrected", "course_id")
    # Null out training file IDs, so one pass counts their words by course and the rest by file.
    file_id = F.when(course_id.isNull() | is_held_out, F.col("file_id"))
    spoken_lines = lookup_join(
        lines.filter(has_letter(F.col("line"))), corrections, ["file_id"], "left"
    )
    labelled_lines = spoken_lines.select(
        course_id.alias("course_id"), file_id.alias("file_id"), "line"
    )
    counts = settle(count_words(labelled_lines, "course_id", "file_id"))
    model = train(counts.filter(F.col("file_id").isNull()))
    predictions = classify(counts.filter(F.col("file_id").isNotNull()), model)
    course_sizes = files.filter(~F.col("held_out")).groupBy("course_id").count()
    fallback = (
        course_sizes.orderBy(F.desc("count"), "course_id").select("course_id").limit(1)
    )
    return (
        files.filter("held_out")
        .join(predictions, "file_id", "left")
        .select(
            "file_id",
            F.col("course_id").alias("actual_course_id"),
            F.coalesce("predicted_course_id", fallback.scalar()).alias(
                "predicted_course_id"
            ),
        )
    )


def accuracy(predictions: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row with the accuracy on held-out files whose course is in the training set."""
    training_courses = files.filter(~F.col("held_out")).select(
        F.col("course_id").alias("actual_course_id")
    )
    is_correct = F.col("actual_course_id") == F.col("predicted_course_id")
    return predictions.join(training_courses, "actual_course_id", "left_semi").agg(
        F.count("*").alias("files"), F.avg(is_correct.cast("int")).alias("accuracy")
    )
