"""Subtitle jobs. Each takes a SparkSession and the location of the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern import metrics
from lectern.plans.lineage import checkpoint, create_scratch_dir
from lectern.plans.sizes import choose_num_passes
from lectern.sources.inputs import InputSource, read_table
from lectern.sources.stored import SnapshotTable
from lectern.subtitles import (
    boring,
    courses,
    cues,
    filing,
    lessons,
    neighbours,
    phrases,
    similarity,
    sketches,
    spelling,
    topics,
    words,
)


def _read_subtitle_lines(
    spark: SparkSession, data: InputSource, *columns: str
) -> DataFrame:
    return read_table(spark, data, "subtitle_lines", *columns, "line")


def _read_stop_words(spark: SparkSession, data: InputSource) -> DataFrame:
    return read_table(spark, data, "boring_words")


def _write_word_list(rows: DataFrame, output: str | None) -> None:
    spark = rows.sparkSession
    word_list = SnapshotTable(
        spark, output or create_scratch_dir(spark), file_format="text"
    )
    word_list.publish(
        rows.select(F.col("word").alias("value")).sortWithinPartitions("value")
    )


def subtitle_top_words(
    spark: SparkSession, data: InputSource, limit: int = 50
) -> DataFrame:
    """Return the most frequent words in the subtitles."""
    return words.get_top_words(
        words.count_words(_read_subtitle_lines(spark, data)), limit
    )


def subtitle_clean_lines(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the cleaned, lower-case spoken lines of the subtitle files."""
    return words.clean_spoken_lines(
        _read_subtitle_lines(spark, data, "file_id", "line_no")
    )


def subtitle_vocabulary_sorted(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the full vocabulary with counts, sorted by word and ranked by frequency."""
    return words.build_sorted_vocabulary(
        words.count_words(_read_subtitle_lines(spark, data))
    )


def subtitle_keywords(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count words, excluding stop words. Fails if no stop word list is supplied."""
    return boring.keywords(
        words.count_words(_read_subtitle_lines(spark, data)),
        _read_stop_words(spark, data),
    )


def boring_word_hits(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count the occurrences of each supplied stop word."""
    return boring.boring_hits(
        words.count_words(_read_subtitle_lines(spark, data)),
        _read_stop_words(spark, data),
    )


def boring_words_derive(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Find the words that occur in every course, and write them as a plain-text stop word list."""
    stop_words = checkpoint(
        boring.universal_words(_read_subtitle_lines(spark, data, "course_id"))
    )
    _write_word_list(stop_words, output)
    return stop_words


def subtitle_keywords_derived(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count keywords without a stop word list by excluding words that occur in every course."""
    keyword_counts = boring.specific_words(
        _read_subtitle_lines(spark, data, "course_id")
    )
    return keyword_counts.withColumnRenamed("groups", "courses")


def boring_list_refresh(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Report which stop words to keep, add or drop, and write the refreshed list."""
    lines = _read_subtitle_lines(spark, data, "course_id")
    actions = checkpoint(boring.refresh_verdicts(lines, _read_stop_words(spark, data)))
    _write_word_list(actions.filter(F.col("verdict") != "drop"), output)
    return actions


def course_top_keywords(
    spark: SparkSession, data: InputSource, limit: int = 10
) -> DataFrame:
    """Find each course's most frequent keywords, for tagging the catalogue."""
    return courses.get_top_keywords(
        _read_subtitle_lines(spark, data, "course_id"),
        _read_stop_words(spark, data),
        limit,
    )


def course_distinctive_words(
    spark: SparkSession, data: InputSource, limit: int = 10
) -> DataFrame:
    """Find each course's most distinctive words by TF-IDF, without a stop word list."""
    return courses.get_distinctive_words(
        _read_subtitle_lines(spark, data, "course_id"), limit
    )


def course_text_profile(spark: SparkSession, data: InputSource) -> DataFrame:
    """Profile each course's subtitles: size, duplicate lines, vocabulary and stop word ratio."""
    lines = read_table(spark, data, "subtitle_lines")
    return courses.profile_course_text(lines, _read_stop_words(spark, data))


def document_source_keywords(
    spark: SparkSession, data: InputSource, limit: int = 50
) -> DataFrame:
    """Derive stop words from whole documents and return each source's top keywords."""
    return courses.get_source_keywords(
        read_table(spark, data, "documents", "source", "text"), limit
    )


def keyword_index(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Write an inverted index that maps each keyword to the courses that use it."""
    lines = _read_subtitle_lines(spark, data, "file_id", "course_id")
    index = courses.build_search_index(lines, _read_stop_words(spark, data))
    table = SnapshotTable(spark, output or create_scratch_dir(spark))
    return table.publish(index.sortWithinPartitions("word"))


def subtitle_misspellings(
    spark: SparkSession, data: InputSource, min_ratio: int = 20
) -> DataFrame:
    """Suggest corrections for words at edit distance 1 from a much more frequent word."""
    return spelling.find_misspellings(
        words.count_words(_read_subtitle_lines(spark, data)), min_ratio
    )


def subtitle_key_phrases(
    spark: SparkSession, data: InputSource, min_total: int = 3
) -> DataFrame:
    """Find recurring keyword bigrams."""
    lines = _read_subtitle_lines(spark, data, "course_id")
    return phrases.extract_key_phrases(lines, _read_stop_words(spark, data), min_total)


def keyword_centrality(spark: SparkSession, data: InputSource) -> DataFrame:
    """Rank keywords by PageRank on the keyword co-occurrence graph."""
    return phrases.compute_centrality(
        _read_subtitle_lines(spark, data), _read_stop_words(spark, data)
    )


def keyword_neighbours(
    spark: SparkSession, data: InputSource, limit: int = 10
) -> DataFrame:
    """Find each keyword's nearest neighbours by context similarity, for search suggestions."""
    lines = _read_subtitle_lines(spark, data, "file_id")
    stop_words = _read_stop_words(spark, data)
    cooccurrences = neighbours.meetings(boring.keyword_sequences(lines, stop_words))
    lesson_keyword_counts = boring.keywords(
        words.count_words(lines, "file_id"), stop_words
    )
    weights = neighbours.context_weights(cooccurrences, lesson_keyword_counts)
    return neighbours.nearest_words(
        neighbours.word_vectors(weights, choose_num_passes(lines)), limit
    )


def subtitle_cues(spark: SparkSession, data: InputSource) -> DataFrame:
    """Parse subtitle lines into timed cues, so that speech can be located in a lesson."""
    return cues.parse_cues(read_table(spark, data, "subtitle_lines"))


def keyword_moments(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find each keyword's first and last timestamp per lesson, for deep links from search."""
    return lessons.get_keyword_timestamps(
        subtitle_cues(spark, data), _read_stop_words(spark, data)
    )


def lesson_pacing(
    spark: SparkSession, data: InputSource, max_chars_per_second: int = 20
) -> DataFrame:
    """Measure each lesson's reading speed, and count its mistimed and rushed cues."""
    return lessons.compute_pacing(subtitle_cues(spark, data), max_chars_per_second)


def related_courses(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find the pairs of courses that share their most characteristic words."""
    return similarity.find_related_pairs(
        similarity.build_signatures(_read_subtitle_lines(spark, data, "course_id"))
    )


def course_families(spark: SparkSession, data: InputSource) -> DataFrame:
    """Cluster courses into connected components, linked by shared characteristic words."""
    lines = _read_subtitle_lines(spark, data, "course_id")
    return similarity.cluster_courses(lines, similarity.build_signatures(lines))


def lesson_course_prediction(
    spark: SparkSession, data: InputSource, hold_out_every: int = 5
) -> DataFrame:
    """Predict the course of unlabelled and held-out lessons, and log the holdout accuracy."""
    lines = _read_subtitle_lines(spark, data, "file_id", "course_id")
    is_held_out = F.col("file_id") % hold_out_every == 0
    files = filing.get_lesson_labels(lines, is_held_out)
    predictions = checkpoint(filing.predict_held_out(lines, files, is_held_out))
    metrics.report("Course prediction", filing.accuracy(predictions, files))
    return predictions


def lesson_topics(
    spark: SparkSession, data: InputSource, topic_count: int = 20
) -> DataFrame:
    """Fit a topic model on the catalogue and return each lesson's topic distribution."""
    lines = _read_subtitle_lines(spark, data, "file_id")
    return topics.compute_topic_distributions(
        lines, _read_stop_words(spark, data), topic_count
    )


def approx_course_vocabulary(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate the vocabulary size of each course and of the whole catalogue."""
    return sketches.estimate_vocabulary_sizes(
        _read_subtitle_lines(spark, data, "course_id")
    )


def approx_frequent_words(
    spark: SparkSession, data: InputSource, share: float = 0.001
) -> DataFrame:
    """Return approximate counts for words with a relative frequency of at least ``share``."""
    return sketches.estimate_frequent_words(_read_subtitle_lines(spark, data), share)
