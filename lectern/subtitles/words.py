"""Tokenization and word counts for subtitle lines.

A word is a space-delimited token of more than three characters in a cleaned line. Cleaning keeps
only ASCII letters and whitespace, so ``Well-made`` becomes ``wellmade`` and accents are dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.text import has_letter, letters_only, split_lines
from lectern.operators.ranking import get_top_n, with_row_number

# Shorter tokens are not counted as words.
MIN_WORD_LENGTH = 4


def frequency_sort_order() -> list[Column]:
    """Return the sort order for all word rankings: ``total`` descending, then ``word``."""
    return [F.desc("total"), F.asc("word")]


def is_word(token: Column) -> Column:
    """Check whether a token from a cleaned line meets the minimum word length."""
    return F.octet_length(token) >= MIN_WORD_LENGTH


def tokenize(cleaned: Column) -> Column:
    """Split a cleaned line into an array of words, preserving their order."""
    return F.regexp_extract_all(cleaned, F.lit(f"[^ ]{{{MIN_WORD_LENGTH},}}"), 0)


def explode_lines(documents: DataFrame) -> DataFrame:
    """Explode each document's ``text`` into one row per ``line``, dropping ``text``."""
    return documents.withColumn("line", F.explode(split_lines(F.col("text")))).drop(
        "text"
    )


def clean_spoken_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its ``cleaned`` text, dropping cue numbers, timings and blank lines."""
    line = F.col("line")
    return (
        lines.filter(has_letter(line))
        .withColumn("cleaned", letters_only(line))
        .drop("line")
    )


def words(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per ``word`` occurrence, with the ``keep_cols`` of its line."""
    return clean_spoken_lines(lines).select(
        *keep_cols, F.explode(tokenize(F.col("cleaned"))).alias("word")
    )


def count_words(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Count each word's occurrences as ``total``, grouped by ``group_cols``."""
    return (
        words(lines, *group_cols)
        .groupBy(*group_cols, "word")
        .agg(F.count("*").alias("total"))
    )


def get_top_words(counts: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent words, ordered by ``position``."""
    return get_top_n(counts, frequency_sort_order(), limit)


def build_sorted_vocabulary(counts: DataFrame) -> DataFrame:
    """Return the vocabulary in alphabetical order, with alphabetical and frequency ranks."""
    ranked = with_row_number(counts, frequency_sort_order(), "count_position")
    numbered = with_row_number(ranked, ["word"], "word_position")
    return numbered.select("word", "total", "word_position", "count_position")
