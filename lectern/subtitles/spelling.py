"""Detect likely misspellings: words at edit distance 1 from a much more frequent word."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.plans.sizes import materialize_with_stats


def find_misspellings(counts: DataFrame, min_ratio: int) -> DataFrame:
    """Find words at Levenshtein distance 1 from a word at least ``min_ratio`` times as frequent.

    ``candidates`` is the number of such corrections, and ``suggestion`` is the most frequent one.
    Words one edit apart share the prefix and suffix around the edit, which are hashed into the
    join key. The alphabet size bounds the number of words per key, so the join fan-out is small.
    """
    total = F.col("total")
    counts = materialize_with_stats(
        counts, longest=F.max(F.when(total >= min_ratio, F.length("word")))
    )
    words_to_check = counts.rows.filter(
        F.length("word") <= (counts.totals["longest"] or 0) + 1
    )
    corrections = _generate_edit_keys(counts.rows.filter(total >= min_ratio)).toDF(
        "suggestion", "offered", "gap"
    )
    best_correction = F.min(F.struct((-F.col("offered")).alias("rank"), "suggestion"))
    return (
        _generate_edit_keys(words_to_check)
        .join(corrections, "gap")
        .filter(F.col("offered") >= min_ratio * total)
        .drop("gap")
        .distinct()
        .filter(F.levenshtein("word", "suggestion", 1) == 1)
        .groupBy("word", "total")
        .agg(
            F.count("*").cast("int").alias("candidates"),
            best_correction["suggestion"].alias("suggestion"),
            F.max("offered").alias("suggestion_total"),
        )
    )


def _generate_edit_keys(counts: DataFrame) -> DataFrame:
    """Hash the prefix and suffix around every character and insertion point of each word."""
    prefix = F.expr("left(word, cut div 2)")
    suffix = F.expr("substr(word, (cut + 3) div 2)")
    edit_positions = F.explode(F.sequence(F.lit(0), 2 * F.length("word")))
    edit_key = F.xxhash64(prefix, suffix).alias("gap")
    return counts.withColumn("cut", edit_positions).select("word", "total", edit_key)
