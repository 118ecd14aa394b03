"""Validate raw exam results, storing typed valid rows and quarantining the rest with a reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.exams.results import parse_valid_score
from lectern.functions.numbers import whole_number
from lectern.operators.counting import exclude_ids
from lectern.plans.lineage import scratch_tables
from lectern.sources.stored import TableSet

_CONTENT_COLUMNS = ("student_id", "subject", "year", "score", "grade")


def validate(results: DataFrame, output_path: str) -> DataFrame:
    """Publish each result to either the ``valid`` or ``quarantine`` table at ``output_path``.

    A result's ``outcome`` is its first failed check among ``no_student``, ``no_subject``,
    ``bad_year``, ``bad_score`` and ``repeat`` (duplicate of an earlier result), otherwise ``ok``.
    Fields are validated and stored without normalization, so ``S-17`` is a valid student ID; only
    the year and score of valid rows are cast to integers. The input is read once, both tables are
    committed atomically, and a rerun overwrites them. Returns each ``result_id`` and outcome, read
    back from the published tables.
    """
    is_valid_year = whole_number(F.col("year")).between(1000, 9999)
    rejection_reason = (
        F.when(F.col("student_id").isNull(), "no_student")
        .when(F.col("subject").isNull(), "no_subject")
        .when(~is_valid_year.eqNullSafe(True), "bad_year")
        .when(parse_valid_score(F.col("score")).isNull(), "bad_score")
    )
    numeric_id = F.col("result_id").try_cast("long")
    row_id = F.monotonically_increasing_id()
    with scratch_tables(results.sparkSession) as materialize:
        checked_df = materialize(
            results.withColumns({"outcome": rejection_reason, "row": row_id})
        )
        # Deduplicate with an aggregation so that a heavily duplicated result does not cause skew.
        deduplicated_df = materialize(
            checked_df.filter(F.col("outcome").isNull())
            .groupBy(*_CONTENT_COLUMNS)
            .agg(
                F.min(F.struct(numeric_id.alias("number"), "result_id", "row")).alias(
                    "first"
                )
            )
            .select("first.row", "first.result_id", *_CONTENT_COLUMNS)
            .withColumns({name: F.col(name).cast("int") for name in ("year", "score")})
        )
        rejected_df = exclude_ids(checked_df, deduplicated_df, "row").fillna(
            "repeat", "outcome"
        )
        tables = TableSet(results.sparkSession, output_path)
        valid_df, quarantine_df = tables.publish(
            valid=deduplicated_df.drop("row"), quarantine=rejected_df.drop("row")
        )
    accepted_df = valid_df.select(numeric_id, F.lit("ok").alias("outcome"))
    return accepted_df.union(quarantine_df.select(numeric_id, "outcome"))
