"""Summaries of the exam results by subject, year and grade."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.exams.results import RESULTS_VIEW, TOP_GRADE, parse_numeric_results
from lectern.functions.numbers import decimal_number, whole_number, whole_part
from lectern.operators.pivots import get_pivot_values, pivot_longer, pivot_wider
from lectern.operators.ranking import build_numbered_report
from lectern.plans.lineage import checkpoint, prevent_pushdown
from lectern.sources.stored import SnapshotTable

_MEASURES = ("average", "std")


def _pivot_column_name(measure: str, year: object) -> str:
    return f"{measure}_{year}"


def _round_to_two_decimals(value: Column) -> Column:
    """Round half away from zero, first removing floating-point error that could mask a tie."""
    return F.round(F.round(value, 11), 2)


def _aggregate_score_stats(results: DataFrame, year: Column) -> DataFrame:
    """Compute the mean and sample standard deviation of the scores per subject and year."""
    scores_df = results.withColumn(
        "score", prevent_pushdown(decimal_number(F.col("score")))
    )
    return scores_df.groupBy("subject", year.alias("year")).agg(
        _round_to_two_decimals(F.avg("score")).alias("average"),
        _round_to_two_decimals(F.stddev_samp("score")).alias("std"),
    )


def year_pivot(results: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot scores to ``average_Y`` and ``std_Y`` per subject, matching year ``Y`` as a string."""
    year_strings = [str(year) for year in years]
    stats_df = _aggregate_score_stats(
        results, F.when(F.col("year").isin(year_strings), F.col("year"))
    )
    return pivot_wider(stats_df, "subject", "year", year_strings, _pivot_column_name)


def publish_year_pivot(results: DataFrame, path: str) -> DataFrame:
    """Publish the subject-by-year pivot table for all numeric years found in the results.

    Returns the published table in long format, since the wide schema depends on the data.
    """
    stats_df = checkpoint(_aggregate_score_stats(results, whole_number(F.col("year"))))
    years = get_pivot_values(stats_df, "year")
    table = SnapshotTable(results.sparkSession, path)
    wide_df = table.publish(
        pivot_wider(stats_df, "subject", "year", years, _pivot_column_name)
    )
    if not years:
        return stats_df.filter(F.col("year").isNotNull())
    return pivot_longer(
        wide_df, "subject", "year", years, _MEASURES, _pivot_column_name
    )


def score_range(results: DataFrame) -> DataFrame:
    """Return each subject's max and min score, truncating decimals and ignoring non-numbers."""
    score = whole_part(F.col("score"))
    return results.groupBy("subject").agg(
        F.max(score).alias("max_score"), F.min(score).alias("min_score")
    )


def grade_groups_in_sql(results: DataFrame) -> DataFrame:
    """Register the ``students`` temp view and count results per subject and grade.

    The output omits the grade. ``year`` comes from the group's first row in the file, and groups
    are ordered by subject, count and the ID of that first row.
    """
    results.createOrReplaceTempView(RESULTS_VIEW)
    # min_by on a string column forces a sort, so pre-aggregate to one row per year.
    counts_df = results.sparkSession.sql(f"""
        WITH years AS (
            SELECT subject, grade, year, count(*) AS results, min(result_id) AS first_id
            FROM {RESULTS_VIEW}
            GROUP BY subject, grade, year
        )
        SELECT sum(results) AS total, subject, min_by(year, first_id) AS year,
               min(first_id) AS first_result_id
        FROM years
        GROUP BY subject, grade
        """)
    sort_columns = ["subject", "total", "first_result_id"]
    return build_numbered_report(counts_df, sort_columns, ["total", "subject", "year"])


def subject_trends(results: DataFrame) -> DataFrame:
    """Compute the mean score and top-grade rate per subject and year, with prior-year values."""
    previous_year_window = (
        Window.partitionBy("subject").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        parse_numeric_results(results, "year")
        .groupBy("subject", "year")
        .agg(
            F.count("*").alias("results"),
            F.avg(whole_number(F.col("score"))).alias("average"),
            (F.count_if(F.col("grade") == TOP_GRADE) / F.count("*")).alias("top_share"),
        )
        .withColumn("previous_average", F.max("average").over(previous_year_window))
        .withColumn("previous_top_share", F.max("top_share").over(previous_year_window))
    )
