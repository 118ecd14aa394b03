"""Course-level text analytics: top keywords, TF-IDF terms, text profiles and a search index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.counting import count_ids_by_bucket
from lectern.operators.joins import lookup_join
from lectern.operators.ranking import desc_rounded, get_top_n_per_group
from lectern.plans.lineage import checkpoint
from lectern.plans.sizes import ensure_min_parallelism
from lectern.subtitles.boring import group_count, keywords
from lectern.subtitles.words import (
    frequency_sort_order,
    explode_lines,
    count_words,
    words,
)


def filter_course_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines with a non-null ``course_id``."""
    return lines_df.filter(F.col("course_id").isNotNull())


def count_words_with_course_frequency(lines_df: DataFrame) -> DataFrame:
    """Return each word's ``total`` per course and the number of ``courses`` containing it.

    Most words occur in a single course, so they are omitted to keep the lookup table small.
    """
    counts_df = checkpoint(count_words(filter_course_lines(lines_df), "course_id"))
    shared_words_df = (
        counts_df.groupBy("word")
        .agg(F.count("*").alias("courses"))
        .filter(F.col("courses") > 1)
    )
    return lookup_join(counts_df, shared_words_df, ["word"], "left").fillna(
        1, "courses"
    )


def get_top_keywords(
    lines_df: DataFrame, stop_words_df: DataFrame, limit: int
) -> DataFrame:
    """Return the ``limit`` most frequent keywords per course."""
    counts_df = keywords(
        count_words(filter_course_lines(lines_df), "course_id"), stop_words_df
    )
    return get_top_n_per_group(counts_df, ["course_id"], frequency_sort_order(), limit)


def get_distinctive_words(lines_df: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` words per course by TF-IDF ``score``.

    Words that occur in every course are excluded. Scores are rounded to six decimal places for
    ranking, so floating-point error cannot break a true tie.
    """
    num_courses = group_count(lines_df, "course_id")
    scored_df = (
        count_words_with_course_frequency(lines_df)
        .withColumn("score", F.col("total") * F.log(num_courses / F.col("courses")))
        .filter(F.col("score") > 0)
    )
    return get_top_n_per_group(
        scored_df, ["course_id"], [desc_rounded("score", 6), "word"], limit
    )


def get_source_keywords(documents_df: DataFrame, limit: int) -> DataFrame:
    """Return each source's ``limit`` most frequent words, excluding words found in every source."""
    valid_df = documents_df.filter(
        F.col("source").isNotNull() & F.col("text").isNotNull()
    )
    counts_df = checkpoint(
        count_words(explode_lines(ensure_min_parallelism(valid_df)), "source")
    )
    source_frequency_df = counts_df.groupBy("word").agg(F.count("*").alias("sources"))
    common_words_df = source_frequency_df.filter(
        F.col("sources") == group_count(valid_df, "source")
    )
    keywords_df = lookup_join(counts_df, common_words_df, ["word"], "left").filter(
        F.col("sources").isNull()
    )
    return get_top_n_per_group(
        keywords_df.drop("sources"), ["source"], frequency_sort_order(), limit
    )


def profile_course_text(lines_df: DataFrame, stop_words_df: DataFrame) -> DataFrame:
    """Compute text size, duplicate line count, vocabulary size and stop word ratio per course.

    Lessons with a null ``course_id`` form a single group.
    """
    stop_word_flags_df = (
        stop_words_df.select("word").distinct().withColumn("listed", F.lit(True))
    )
    word_stats_df = (
        count_words(lines_df, "course_id")
        .join(stop_word_flags_df, "word", "left")
        .groupBy(F.col("course_id").alias("speaking_course"))
        .agg(
            F.sum("total").alias("word_count"),
            F.count("*").alias("distinct_words"),
            F.sum(F.when(F.col("listed"), F.col("total")).otherwise(0)).alias(
                "boring_count"
            ),
        )
    )
    return (
        _profile_lines(lines_df)
        .join(
            word_stats_df,
            F.col("course_id").eqNullSafe(F.col("speaking_course")),
            "left",
        )
        .withColumn("boring_share", F.col("boring_count") / F.col("word_count"))
        .fillna(0, ["word_count", "distinct_words"])
        .drop("speaking_course", "boring_count")
    )


def _profile_lines(lines_df: DataFrame) -> DataFrame:
    buckets_df = count_ids_by_bucket(
        lines_df, ["course_id", "file_id"], "line_no", F.count("*").alias("rows")
    )
    return buckets_df.groupBy("course_id").agg(
        F.count_distinct("file_id").alias("files"),
        F.sum("rows").alias("line_count"),
        F.sum(F.col("rows") - F.col("ids")).alias("repeated_lines"),
    )


def build_search_index(lines_df: DataFrame, stop_words_df: DataFrame) -> DataFrame:
    """Build an inverted index of each keyword's frequency, file count, courses and top course."""
    keywords_df = keywords(
        words(filter_course_lines(lines_df), "course_id", "file_id"), stop_words_df
    )
    # Count files separately from courses, because one file's lines may belong to several courses.
    counts_df = keywords_df.groupingSets(
        [["word", "course_id"], ["word", "file_id"]], "word", "course_id", "file_id"
    ).agg(F.count("*").alias("uses"))
    is_course_row = F.col("course_id").isNotNull()
    course_sort_key = F.when(
        is_course_row, F.struct((-F.col("uses")).alias("rank"), "course_id")
    )
    return counts_df.groupBy("word").agg(
        F.sum(F.when(is_course_row, F.col("uses"))).alias("total"),
        F.count("file_id").alias("files"),
        F.sort_array(F.collect_list("course_id")).alias("course_ids"),
        F.min(course_sort_key)["course_id"].alias("top_course_id"),
    )
