"""Exact order statistics of the scores within each subject and year.

A single subject and year can be far too large to sort in one task, but scores have low
cardinality. All statistics are therefore computed from a score histogram.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.exams.results import parse_numeric_results
from lectern.operators.joins import lookup_join
from lectern.operators.ranking import get_top_n_per_group
from lectern.plans.lineage import checkpoint
from lectern.plans.sizes import looks_small

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_GROUP_COLUMNS = ("subject", "year")


def _histogram(scores_df: DataFrame) -> DataFrame:
    """Return per-score (``tied``), cumulative (``at_or_below``) and group (``results``) counts."""
    cumulative_window = Window.partitionBy(*_GROUP_COLUMNS).orderBy("score")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        scores_df.groupBy(*_GROUP_COLUMNS, "score")
        .agg(F.count("*").alias("tied"))
        .withColumn("at_or_below", F.sum("tied").over(cumulative_window))
        .withColumn("results", F.sum("tied").over(group_window))
    )


def _rank() -> Column:
    return F.col("results") - F.col("at_or_below") + 1


def quartiles(results: DataFrame) -> DataFrame:
    """Compute exact score quartiles per subject and year, using linear interpolation."""

    def get_score_at(index: Column) -> Column:
        return F.min(F.when(F.col("at_or_below") > index, F.col("score"))).cast(
            "double"
        )

    def compute_quantile(fraction: float) -> Column:
        index = (F.col("results") - 1) * fraction
        lower = get_score_at(F.floor(index))
        upper = get_score_at(F.ceil(index))
        return lower + (upper - lower) * (index - F.floor(index))

    grouped = _histogram(parse_numeric_results(results, "year", "score")).groupBy(
        *_GROUP_COLUMNS, "results"
    )
    return grouped.agg(
        *[
            compute_quantile(fraction).alias(name)
            for name, fraction in QUARTILES.items()
        ]
    )


def rank_scores(results: DataFrame) -> DataFrame:
    """Compute each result's descending rank and cumulative distribution per subject and year."""
    scores_df = parse_numeric_results(results, "year", "score").select(
        "result_id", *_GROUP_COLUMNS, "score"
    )
    ranks_df = _histogram(scores_df).select(
        *_GROUP_COLUMNS,
        "score",
        _rank().alias("score_rank"),
        (F.col("at_or_below") / F.col("results")).alias("share_at_or_below"),
    )
    joined_df = lookup_join(scores_df, ranks_df, [*_GROUP_COLUMNS, "score"])
    return joined_df.select("result_id", *ranks_df.columns)


def top_students(results: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` students by best score per subject and year, including ties."""
    scores_df = parse_numeric_results(
        results.filter(F.col("student_id").isNotNull()), "year", "score"
    )
    if not looks_small(results):
        scores_df = _filter_top_candidates(scores_df, top_n)
    best_scores_df = checkpoint(
        scores_df.groupBy(*_GROUP_COLUMNS, "student_id").agg(
            F.max("score").alias("score")
        )
    )
    top_ranks_df = (
        _histogram(best_scores_df)
        .filter(_rank() <= top_n)
        .select(*_GROUP_COLUMNS, "score", _rank().cast("int").alias("place"))
    )
    return lookup_join(best_scores_df, top_ranks_df, [*_GROUP_COLUMNS, "score"]).select(
        *_GROUP_COLUMNS, "student_id", F.col("score").alias("best_score"), "place"
    )


def _filter_top_candidates(scores_df: DataFrame, top_n: int) -> DataFrame:
    """Drop results below a score threshold that at least ``top_n`` distinct students reach.

    One student per score is enough to find the threshold, so most rows are never shuffled.
    """
    sample_df = scores_df.groupBy(*_GROUP_COLUMNS, "score").agg(
        F.max("student_id").alias("student_id")
    )
    best_scores_df = sample_df.groupBy(*_GROUP_COLUMNS, "student_id").agg(
        F.max("score").alias("bar")
    )
    top_n_df = get_top_n_per_group(
        best_scores_df, _GROUP_COLUMNS, [F.desc("bar"), "student_id"], top_n
    )
    thresholds_df = top_n_df.filter(F.col("position") == top_n).select(
        *_GROUP_COLUMNS, "bar"
    )
    joined_df = lookup_join(scores_df, thresholds_df, _GROUP_COLUMNS, "left")
    return joined_df.filter(F.col("score") >= F.coalesce("bar", "score")).drop("bar")
