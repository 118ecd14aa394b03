"""Estimates from fixed-size sketches, for catalogues whose vocabulary is too large to shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.plans.lineage import checkpoint
from lectern.subtitles.courses import filter_course_lines
from lectern.subtitles.words import words

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# A frequent-items sketch overcounts by at most 3.5 N / slots and has a load factor of 3/4, so
# tracking 14 / share items keeps the error below share * N / 5.
_ITEMS_PER_INVERSE_SHARE = 14
_MERGE_GROUPS = 512


def estimate_vocabulary_sizes(lines: DataFrame) -> DataFrame:
    """Return the exact ``word_count`` and estimated ``distinct_words`` per course.

    The row with a null ``course_id`` holds the totals across all courses.
    """
    lines = filter_course_lines(lines)
    tokens = words(lines, "course_id")
    tokens_with_empty_courses = tokens.unionByName(
        lines.select("course_id").distinct(), allowMissingColumns=True
    )
    course_sketches = checkpoint(
        tokens_with_empty_courses.groupBy("course_id").agg(
            F.count("word").alias("word_count"),
            F.hll_sketch_agg("word", _HLL_BITS).alias("sketch"),
        )
    )
    catalogue_sketch = course_sketches.agg(
        F.coalesce(F.sum("word_count"), F.lit(0)).alias("word_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return course_sketches.unionByName(
        catalogue_sketch, allowMissingColumns=True
    ).select(
        "course_id",
        "word_count",
        F.hll_sketch_estimate("sketch").alias("distinct_words"),
    )


def estimate_frequent_words(lines: DataFrame, share: float) -> DataFrame:
    """Return a count ``estimate`` for every word making up at least ``share`` of ``all_words``.

    Estimates never undercount, and overcount by less than ``share * all_words / 5``.
    Per-partition sketches are merged in two stages, so that no single task receives them all.
    """
    max_items_tracked = int(_ITEMS_PER_INVERSE_SHARE / share)
    merged_sketch = (
        words(lines)
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("words"),
        )
        # Group by a constant: without a grouping key, the combine fails on empty partitions.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("words").alias("all_words"),
        )
    )
    candidates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_items_tracked})"))
    return merged_sketch.select(
        candidates.alias("word", "estimate"), "all_words"
    ).filter(F.col("estimate") / F.col("all_words") >= share)
