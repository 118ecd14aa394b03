"""Per-lesson keyword timestamps and pacing metrics, computed from timed cues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.subtitles.boring import keywords
from lectern.subtitles.words import words


def get_keyword_timestamps(cues: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return the ``total`` count and the first and last cue start time per keyword and lesson."""
    tokens = words(cues.withColumnRenamed("speech", "line"), "file_id", "start_ms")
    return (
        keywords(tokens, stop_words)
        .groupBy("word", "file_id")
        .agg(
            F.count("*").alias("total"),
            F.min("start_ms").alias("first_ms"),
            F.max("start_ms").alias("last_ms"),
        )
    )


def compute_pacing(cues: DataFrame, max_chars_per_second: int) -> DataFrame:
    """Compute display time, reading speed and cue quality counts for each lesson with cues.

    A cue is ``mistimed`` if its duration is not positive, which excludes it from the time and
    speed metrics. It is ``rushed`` if its reading speed exceeds ``max_chars_per_second``.
    """
    duration = F.col("end_ms") - F.col("start_ms")
    shown_ms = F.when(duration > 0, duration)
    num_chars = F.when(duration > 0, F.length("speech"))
    return cues.groupBy("file_id").agg(
        F.count("*").alias("cues"),
        F.count_if(duration <= 0).alias("mistimed"),
        F.count_if(
            num_chars.cast("long") * 1000 > shown_ms * max_chars_per_second
        ).alias("rushed"),
        F.zeroifnull(F.sum(shown_ms)).alias("shown_ms"),
        (F.sum(num_chars) * 1000 / F.sum(shown_ms)).alias("chars_per_second"),
    )
