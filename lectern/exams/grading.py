"""Consistency checks between grades and scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.exams.results import MAX_SCORE, MIN_SCORE, parse_numeric_results
from lectern.operators.joins import lookup_join


def grade_mismatches(results_df: DataFrame) -> DataFrame:
    """Return results whose grade differs from the majority grade for their subject and score.

    Grade boundaries are inferred from the data, so no grading scheme is needed. Rows are flagged
    only when ``usual_grade`` has a strict majority (``usual_share`` above 0.5). Results without a
    grade or without a score from 0 to 100 are ignored.
    """
    graded_df = parse_numeric_results(results_df.filter(F.col("grade") != ""), "score")
    graded_df = graded_df.filter(F.col("score").between(MIN_SCORE, MAX_SCORE))
    grade_share = F.col("count") / F.sum("count").over(
        Window.partitionBy("subject", "score")
    )
    majority_grades_df = (
        graded_df.groupBy("subject", "score", F.col("grade").alias("usual_grade"))
        .count()
        .select("subject", "score", "usual_grade", grade_share.alias("usual_share"))
        .filter(F.col("usual_share") > 0.5)
    )
    return (
        lookup_join(graded_df, majority_grades_df, ["subject", "score"])
        .filter(F.col("grade") != F.col("usual_grade"))
        .select("result_id", "subject", "score", "grade", "usual_grade", "usual_share")
    )
