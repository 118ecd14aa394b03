"""Aggregations of exam attempts: student transcripts and score gains from resits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.exams.results import MAX_SCORE, MIN_SCORE, parse_numeric_results


def transcripts(results: DataFrame) -> DataFrame:
    """Summarize each student's attempts, subjects, year range, mean final score and best subject.

    A subject's final score is from the latest year, with ties broken by highest ``result_id``.
    Pre-aggregating by subject avoids skew from a placeholder ID with millions of results.
    """
    scores_df = parse_numeric_results(
        results.filter(F.col("student_id").isNotNull()), "year", "score"
    )
    per_subject_df = scores_df.groupBy("student_id", "subject").agg(
        F.count("*").alias("attempts"),
        F.min("year").alias("first_year"),
        F.max(F.struct("year", "result_id", "score")).alias("final"),
    )
    subject_sort_key = F.struct((-F.col("final.score")).alias("rank"), "subject")
    return per_subject_df.groupBy("student_id").agg(
        F.sum("attempts").alias("attempts"),
        F.sort_array(F.collect_list("subject")).alias("subjects"),
        F.avg("final.score").alias("average"),
        F.min(subject_sort_key)["subject"].alias("best_subject"),
        F.min("first_year").alias("first_year"),
        F.max("final.year").alias("last_year"),
    )


def resit_gains(results: DataFrame) -> DataFrame:
    """Count ``students`` and ``resitters`` per subject, and summarize the resitters' score gains.

    A resitter has valid scores (0 to 100) in more than one year. Their gain is the best score in
    their last year minus the best score in their first.
    """
    scores_df = parse_numeric_results(
        results.filter(F.col("student_id").isNotNull()), "year", "score"
    )
    # Pack year and score into one number to avoid the sort-based aggregation a struct requires.
    radix = MAX_SCORE + 1
    year_offset = F.col("year").cast("long") * radix
    score = F.col("score")
    first_score, last_score = (
        F.pmod(F.max(score + sign * year_offset), F.lit(radix)) for sign in (-1, 1)
    )
    return (
        scores_df.filter(score.between(MIN_SCORE, MAX_SCORE))
        .groupBy("subject", "student_id")
        .agg(
            F.when(F.min("year") < F.max("year"), last_score - first_score).alias(
                "gain"
            )
        )
        .groupBy("subject")
        .agg(
            F.count("*").alias("students"),
            F.count("gain").alias("resitters"),
            F.count_if(F.col("gain") > 0).alias("improved"),
            F.avg("gain").alias("average_gain"),
        )
    )
