"""Keyword bigrams and co-occurrence centrality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.text import split_at_spaces
from lectern.operators.graphs import page_rank
from lectern.subtitles.boring import keyword_sequences, keywords
from lectern.subtitles.words import is_word, clean_spoken_lines


def explode_word_pairs(array_col: str, distance: int = 1) -> Column:
    """Explode an array into (``first_word``, ``second_word``) pairs ``distance`` positions apart."""
    num_pairs = F.greatest(F.size(array_col) - distance, F.lit(0))
    pairs = F.arrays_zip(
        F.slice(array_col, 1, num_pairs), F.slice(array_col, 1 + distance, num_pairs)
    )
    return F.inline(pairs).alias("first_word", "second_word")


def extract_key_phrases(
    lines: DataFrame, stop_words: DataFrame, min_total: int
) -> DataFrame:
    """Return the keyword bigrams that occur at least ``min_total`` times.

    The two keywords must be separated only by spaces. ``courses`` is the number of courses in
    which the bigram occurs.
    """
    tokens = F.array_remove(split_at_spaces(F.col("cleaned")), "")
    bigrams = (
        clean_spoken_lines(lines)
        .select("course_id", tokens.alias("pieces"))
        .select("course_id", explode_word_pairs("pieces"))
    )
    for word_col in ("first_word", "second_word"):
        bigrams = keywords(
            bigrams.filter(is_word(F.col(word_col))), stop_words, word_col
        )
    return (
        bigrams.groupBy("first_word", "second_word")
        .agg(
            F.count("*").alias("total"), F.count_distinct("course_id").alias("courses")
        )
        .filter(F.col("total") >= min_total)
    )


def compute_centrality(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute keyword PageRank, with an edge between consecutive keywords in a line."""
    edges = keyword_sequences(lines, stop_words).select(explode_word_pairs("keywords"))
    return page_rank(edges).withColumnRenamed("node", "word")
