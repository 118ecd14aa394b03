"""Pairwise score correlations between subjects."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.exams.results import get_valid_scores
from lectern.operators.joins import lookup_join
from lectern.operators.ranking import with_row_number

TILE_SUBJECTS = 128


def subject_correlations(
    results_df: DataFrame, min_students: int, tile_subjects: int = TILE_SUBJECTS
) -> DataFrame:
    """Compute the Pearson correlation of students' best scores for each pair of subjects.

    Only pairs with at least ``min_students`` students in common are returned. The
    subject-by-subject matrix of sums is computed in square tiles of size ``tile_subjects``; a
    typical catalogue fits in one tile. Tiling bounds the rows one student generates within a task,
    and the products are aggregated map-side, so only the matrix itself is shuffled.
    """
    scores_df = get_valid_scores(results_df)
    frequent_df = (
        scores_df.groupBy("subject").count().filter(F.col("count") >= min_students)
    )
    subjects_df = with_row_number(frequent_df.select("subject"), ["subject"], "number")
    best_scores_df = (
        lookup_join(scores_df, subjects_df, ["subject"])
        .groupBy("student_id", "number")
        .agg(F.max("score").alias("mark"))
    )
    sums_df = _pair_sums(
        best_scores_df, math.ceil(subjects_df.count() / tile_subjects) or 1
    )
    pairs_df = sums_df.filter(F.col("n") >= min_students)
    for side in ("a", "b"):
        pairs_df = pairs_df.join(subjects_df.toDF(f"subject_{side}", side), side)
    return pairs_df.select(
        "subject_a",
        "subject_b",
        F.col("n").alias("students"),
        _pearson_correlation().alias("correlation"),
    )


def subject_pairs(student_subjects_df: DataFrame, num_bands: int) -> DataFrame:
    """Return all ordered pairs of each student's rows as structs ``a`` and ``b``, for aggregation.

    ``student_subjects_df`` has one row per ``student_id`` and subject ``number``. Subjects are
    bucketed into ``num_bands`` bands, and a task holds only two bands of a student at a time.
    """
    band = F.col("number") % num_bands
    tiles_df = (
        student_subjects_df.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1)))
        )
        .groupBy(
            "student_id",
            F.least(band, "other").alias("low_band"),
            F.greatest(band, "other").alias("high_band"),
        )
        .agg(
            F.collect_list(
                F.struct(*student_subjects_df.drop("student_id").columns)
            ).alias("cells")
        )
    )
    band_sum = F.col("a.number") % num_bands + F.col("b.number") % num_bands
    return (
        tiles_df.select("*", F.explode("cells").alias("a"))
        .select("*", F.explode("cells").alias("b"))
        .filter(band_sum == F.col("low_band") + F.col("high_band"))
        .select("a", "b")
    )


def _pair_sums(best_scores_df: DataFrame, num_bands: int) -> DataFrame:
    """Compute correlation sums per subject pair ``a < b``, over students with a score in both."""
    a, b, x, y = map(F.col, "abxy")
    return (
        subject_pairs(best_scores_df, num_bands)
        .selectExpr("a.number AS a", "b.number AS b", "a.mark AS x", "b.mark AS y")
        .filter(a < b)
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("n"),
            F.sum(x).alias("x"),
            F.sum(y).alias("y"),
            F.sum(x * x).alias("xx"),
            F.sum(x * y).alias("xy"),
            F.sum(y * y).alias("yy"),
        )
    )


def _pearson_correlation() -> Column:
    """Compute Pearson's r from exact integer sums, so zero variance gives null, not float noise."""
    n, x, y, xx, xy, yy = (
        F.col(name).cast("decimal(18,0)") for name in ("n", "x", "y", "xx", "xy", "yy")
    )
    denominator = F.sqrt(n * xx - x * x) * F.sqrt(n * yy - y * y)
    return F.round(F.try_divide((n * xy - x * y).cast("double"), denominator), 9)
