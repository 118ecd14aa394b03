"""Subject mean scores adjusted for the ability of the students who took each subject.

The model is ``score = subject mean + student ability``, fitted by least squares with an L2
penalty on the abilities. Given the means, a student's optimal ability is the sum of their
residuals divided by their result count plus one. Substituting this back leaves a linear system
with one unknown per subject.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.exams.correlations import TILE_SUBJECTS, subject_pairs
from lectern.exams.results import get_valid_scores
from lectern.operators.joins import lookup_join
from lectern.operators.linear import conjugate_gradients
from lectern.operators.ranking import with_row_number
from lectern.plans.lineage import checkpoint
from lectern.plans.sizes import materialize_with_stats


def subject_difficulty(
    results_df: DataFrame, tile_subjects: int = TILE_SUBJECTS
) -> DataFrame:
    """Return each subject's count of valid ``results``, ``raw_mean`` and ``adjusted_mean``.

    The coefficient matrix is aggregated once over all students, in square tiles of size
    ``tile_subjects``. It stays distributed as a DataFrame of entries, and the system is solved
    with the conjugate gradient method.
    """
    student_window = Window.partitionBy("student_id")
    student_subjects_df = checkpoint(
        get_valid_scores(results_df)
        .groupBy("student_id", "subject")
        .agg(F.count("*").alias("sittings"), F.sum("score").alias("points"))
        .withColumn(
            "share", F.col("sittings") / (F.sum("sittings").over(student_window) + 1)
        )
        .withColumn(
            "rhs",
            F.col("points") - F.col("share") * F.sum("points").over(student_window),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("sittings", "points", "rhs")]
    subjects = materialize_with_stats(
        with_row_number(
            student_subjects_df.groupBy("subject").agg(*sum_exprs), ["subject"], "row"
        )
    )
    indexed_df = lookup_join(
        student_subjects_df,
        subjects.rows.selectExpr("subject", "row AS number"),
        ["subject"],
    )
    num_bands = math.ceil(subjects.count / tile_subjects) or 1
    on_diagonal = (F.col("a.number") == F.col("b.number")).cast("int")
    matrix_df = (
        subject_pairs(
            indexed_df.select("student_id", "number", "sittings", "share"), num_bands
        )
        .groupBy(F.col("a.number").alias("row"), F.col("b.number").alias("column"))
        .agg(
            F.sum((on_diagonal - F.col("a.share")) * F.col("b.sittings")).alias("entry")
        )
    )
    return subjects.rows.join(
        conjugate_gradients(matrix_df, subjects.rows), "row"
    ).select(
        "subject",
        F.col("sittings").alias("results"),
        (F.col("points") / F.col("sittings")).alias("raw_mean"),
        F.col("solution").alias("adjusted_mean"),
    )
