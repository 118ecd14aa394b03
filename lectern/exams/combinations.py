"""Frequent itemset mining of the subjects that students take together."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import lookup_join
from lectern.plans.lineage import checkpoint


def frequent_combinations(
    results_df: DataFrame, min_students: int, min_share: float
) -> DataFrame:
    """Find frequent itemsets of two or more ``subjects`` using FP-growth.

    An itemset's support must reach both ``min_students`` and ``min_share`` of the students who
    take any subject. Infrequent subjects cannot be in a frequent itemset, so they are pruned
    first, which bounds the transaction size even for a placeholder student id.
    """
    valid_df = results_df.filter(
        F.col("student_id").isNotNull() & (F.col("subject") != "")
    )
    enrolments_df = checkpoint(valid_df.select("student_id", "subject").distinct())
    num_students = enrolments_df.select("student_id").distinct().count()
    min_count = max(1, min_students, math.ceil(round(min_share * num_students, 6)))
    frequent_df = (
        enrolments_df.groupBy("subject").count().filter(F.col("count") >= min_count)
    )
    by_student = lookup_join(enrolments_df, frequent_df, ["subject"]).groupBy(
        "student_id"
    )
    # Subtract 0.5 so that FPGrowth rounds the support threshold up to exactly min_count.
    fp_growth = FPGrowth(
        itemsCol="subjects", minSupport=(min_count - 0.5) / max(num_students, min_count)
    )
    model = fp_growth.fit(
        checkpoint(by_student.agg(F.collect_list("subject").alias("subjects")))
    )
    return model.freqItemsets.filter(F.size("items") > 1).select(
        F.sort_array("items").alias("subjects"),
        F.size("items").alias("subject_count"),
        F.col("freq").alias("students"),
        (F.col("freq") / num_students).alias("share"),
    )
