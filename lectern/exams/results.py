"""Numeric parsing, filtering and flagging of raw exam results."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.named import register_sql_function
from lectern.functions.numbers import whole_number
from lectern.plans.lineage import prevent_pushdown

# The temp view name for the results, the highest grade, and the valid score range.
RESULTS_VIEW = "students"
TOP_GRADE = "A+"
MIN_SCORE, MAX_SCORE = 0, 100


def parse_valid_score(text: Column) -> Column:
    """Parse a score as an integer from 0 to 100, returning null if it is invalid."""
    return F.when(
        whole_number(text).between(MIN_SCORE, MAX_SCORE), text.try_cast("int")
    )


def parse_numeric_results(results: DataFrame, *columns: str) -> DataFrame:
    """Parse ``columns`` as integers, dropping rows that fail to parse or have a null subject."""
    results = results.filter(F.col("subject").isNotNull())
    for column in columns:
        results = results.withColumn(
            column, prevent_pushdown(whole_number(F.col(column)))
        )
    return results.dropna(subset=list(columns))


def get_valid_scores(results: DataFrame) -> DataFrame:
    """Return ``student_id``, ``subject`` and integer ``score`` for rows where all are valid."""
    parsed_df = parse_numeric_results(
        results.filter(F.col("student_id").isNotNull()), "score"
    )
    valid_df = parsed_df.filter(F.col("score").between(MIN_SCORE, MAX_SCORE))
    return valid_df.select("student_id", "subject", "score")


def filter_subject_from_year(
    results: DataFrame, subject: str, start_year: int
) -> DataFrame:
    """Filter to one subject from ``start_year`` onwards, dropping rows with a non-integer year."""
    subject_df = results.filter(F.col("subject") == subject)
    return subject_df.filter(whole_number(F.col("year")) >= start_year)


def register_passed(spark: SparkSession) -> Callable[[Column], Column]:
    """Register SQL function ``passed(score)``, a null-safe check that the *score* is ``A+``."""
    body = f"score <=> '{TOP_GRADE}'"
    return register_sql_function(spark, "passed", "score STRING", "BOOLEAN", body)


def with_pass_flag(results: DataFrame) -> DataFrame:
    """Register the ``students`` temp view and add a ``pass`` column computed by ``passed``."""
    spark = results.sparkSession
    results.createOrReplaceTempView(RESULTS_VIEW)
    passed = register_passed(spark)
    return spark.table(RESULTS_VIEW).withColumn("pass", passed(F.col("score")))


def distinct_scores_in_sql(results: DataFrame, subject: str) -> DataFrame:
    """Register the ``students`` temp view and return one subject's distinct raw scores."""
    results.createOrReplaceTempView(RESULTS_VIEW)
    query = f"SELECT DISTINCT score FROM {RESULTS_VIEW} WHERE subject = :subject"
    return results.sparkSession.sql(query, args={"subject": subject})
