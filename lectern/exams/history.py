"""Versioned audit trail of exam results and their corrections, per student, subject and year."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.exams.uploads import FIELDS, KEY_COLUMNS, has_key, parse_uploads
from lectern.operators.joins import lookup_join
from lectern.plans.lineage import scratch_tables, settle
from lectern.plans.sizes import choose_num_partitions
from lectern.sources.stored import TableSet

_MIN_RECORDS_PER_TASK = 20_000
_MAX_TASK_REPORTS = 250_000


def publish_history(
    results_df: DataFrame, upload_lines_df: DataFrame, output: str
) -> DataFrame:
    """Publish the ``history`` and ``quarantine`` tables to ``output`` and return ``history``.

    Within each key, exam results come first, ordered by id, followed by uploads ordered by file
    and line. Records missing a student, subject or year are quarantined. Raw field values are
    preserved, both tables are committed together, and a rerun overwrites them.
    """
    base_df = results_df.withColumn("student_id", F.col("student_id").cast("string"))
    with scratch_tables(results_df.sparkSession) as materialize:
        reports = base_df.unionByName(
            parse_uploads(upload_lines_df), allowMissingColumns=True
        )
        reports = materialize(reports)
        history_df, _ = TableSet(results_df.sparkSession, output).publish(
            history=versions(reports.filter(has_key())),
            quarantine=reports.filter(~has_key()),
        )
    return history_df


def versions(reports: DataFrame) -> DataFrame:
    """Collapse each key's consecutive records with the same score and grade into one version row.

    Records are range-partitioned into partitions of bounded size, so a skewed key is spread
    across tasks. Versions are computed within each partition, then merged only for the few keys
    that span a partition boundary.
    """
    row_count = reports.count()
    order_columns = ["file_id", "place"]
    num_partitions = choose_num_partitions(
        reports.sparkSession, row_count, _MIN_RECORDS_PER_TASK
    )
    num_partitions = max(num_partitions, math.ceil(row_count / _MAX_TASK_REPORTS))
    source_position = F.coalesce("line_no", F.col("result_id").try_cast("long")).alias(
        "place"
    )
    # Spark samples range boundaries randomly, so materialize the result before reading it twice.
    partitioned_df = settle(
        reports.select(*FIELDS, "file_id", source_position)
        .repartitionByRange(num_partitions, *KEY_COLUMNS, *order_columns)
        .withColumn("range", F.spark_partition_id())
    )
    range_window = Window.partitionBy(*KEY_COLUMNS, "range")
    score_and_grade = F.struct("score", "grade")
    ordered_window = range_window.orderBy(*order_columns)
    position = F.col("position")
    next_position = F.lead(position).over(range_window.orderBy(position))
    range_versions_df = settle(
        partitioned_df.repartition(num_partitions, *KEY_COLUMNS, "range")
        .select(
            "*",
            F.row_number().over(ordered_window).cast("long").alias("position"),
            F.lag(score_and_grade).over(ordered_window).alias("previous"),
            F.count("*").over(range_window).alias("size"),
        )
        .filter(~score_and_grade.eqNullSafe(F.col("previous")))
        .select(
            *KEY_COLUMNS,
            F.row_number()
            .over(range_window.orderBy(position))
            .cast("long")
            .alias("version"),
            "score",
            "grade",
            (F.coalesce(next_position, F.col("size") + 1) - position).alias("reports"),
            F.col("file_id").alias("from_file_id"),
            next_position.isNull().alias("is_current"),
            "range",
        )
    )
    first_keys_df = partitioned_df.groupBy("range").agg(
        F.min(F.struct(*KEY_COLUMNS)).alias("sitting")
    )
    boundary_keys_df = first_keys_df.select(
        "sitting.*", F.lit(True).alias("at_cut")
    ).distinct()
    flagged_df = lookup_join(range_versions_df, boundary_keys_df, KEY_COLUMNS, "left")
    columns = range_versions_df.drop("range").columns
    merged_df = _merge_range_versions(
        flagged_df.filter("at_cut").drop("at_cut"), num_partitions
    )
    return (
        flagged_df.filter("at_cut IS NULL")
        .select(*columns)
        .union(merged_df.select(*columns))
    )


def _merge_range_versions(
    range_versions_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Merge the versions computed per ``range`` partition into one version sequence per key."""
    score_and_grade = F.struct("score", "grade")
    version = F.col("version")
    key_window = Window.partitionBy(*KEY_COLUMNS)
    ordered_window = key_window.orderBy("range")
    continues_previous = (
        F.col("first").eqNullSafe(F.lag("last").over(ordered_window)).cast("long")
    )
    offsets_df = (
        range_versions_df.filter((version == 1) | F.col("is_current"))
        .groupBy(*KEY_COLUMNS, "range")
        .agg(
            F.max(version).alias("runs"),
            F.min_by(score_and_grade, version).alias("first"),
            F.max_by(score_and_grade, version).alias("last"),
        )
        .withColumn("new", F.col("runs") - continues_previous)
        .select(
            *KEY_COLUMNS,
            "range",
            (F.sum("new").over(ordered_window) - F.col("runs")).alias("earlier"),
            F.sum("new").over(key_window).alias("latest"),
        )
    )
    return (
        lookup_join(range_versions_df, offsets_df, [*KEY_COLUMNS, "range"])
        .withColumn("version", version + F.col("earlier"))
        .repartition(num_partitions, *KEY_COLUMNS, "version")
        .groupBy(*FIELDS, "version", (version == F.col("latest")).alias("is_current"))
        .agg(
            F.sum("reports").alias("reports"),
            F.min_by("from_file_id", "range").alias("from_file_id"),
        )
    )
