"""Exam jobs. Each takes a SparkSession and the location of the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern import metrics
from lectern.exams import (
    combinations,
    correlations,
    difficulty,
    grading,
    history,
    prediction,
    results,
    standing,
    summaries,
    transcripts,
    upload_schemas,
    uploads,
    validation,
)
from lectern.operators.profiling import profile_text_columns
from lectern.operators.ranking import get_top_n
from lectern.plans.lineage import checkpoint, create_scratch_dir
from lectern.sources.inputs import (
    InputSource,
    read_with_file_schema,
    read_table_uncast,
    read_with_empty_as_null,
    read_table,
    replace_empty_with_null,
)

# Default filter for the standard exam reports.
DEFAULT_SUBJECT = "Modern Art"
DEFAULT_FIRST_YEAR = 2007
DEFAULT_CONDITION = f"subject = '{DEFAULT_SUBJECT}' AND year >= '{DEFAULT_FIRST_YEAR}'"


def _read_results_like_csv(
    spark: SparkSession, data: InputSource, *columns: str
) -> DataFrame:
    return read_with_empty_as_null(spark, data, "exam_results", *columns)


def _read_raw_results(spark: SparkSession, data: InputSource) -> DataFrame:
    return replace_empty_with_null(read_table_uncast(spark, data, "exam_results"))


def _read_results_table(
    spark: SparkSession, data: InputSource, *columns: str
) -> DataFrame:
    return read_table(spark, data, "exam_results", *columns)


def exam_filter_text_year(
    spark: SparkSession, data: InputSource, condition: str = DEFAULT_CONDITION
) -> DataFrame:
    """Filter results by a SQL condition on the raw strings, where year ``98`` sorts after 2007."""
    return _read_results_like_csv(spark, data).filter(condition)


def exam_filter_numeric_year(
    spark: SparkSession,
    data: InputSource,
    subject: str = DEFAULT_SUBJECT,
    first_year: int = DEFAULT_FIRST_YEAR,
) -> DataFrame:
    """Filter results by subject and minimum year, comparing years numerically."""
    return replace_empty_with_null(
        results.filter_subject_from_year(
            _read_results_table(spark, data), subject, first_year
        )
    )


def exam_preview(
    spark: SparkSession,
    data: InputSource,
    subject: str = DEFAULT_SUBJECT,
    first_year: int = DEFAULT_FIRST_YEAR,
    limit: int = 10,
) -> DataFrame:
    """Preview the first results for a subject and minimum year, in deterministic order."""
    filtered_df = results.filter_subject_from_year(
        _read_results_table(spark, data), subject, first_year
    )
    return get_top_n(filtered_df, ["result_id"], limit)


def exam_pass_flag(spark: SparkSession, data: InputSource) -> DataFrame:
    """Add a pass flag to every result using the SQL function ``passed``."""
    return results.with_pass_flag(_read_results_like_csv(spark, data))


def exam_french_scores_sql(
    spark: SparkSession, data: InputSource, subject: str = "French"
) -> DataFrame:
    """List the distinct scores for one subject using SQL."""
    return results.distinct_scores_in_sql(_read_results_table(spark, data), subject)


def exam_column_profile(spark: SparkSession, data: InputSource) -> DataFrame:
    """Log the exam file's schema and profile its string columns."""
    file_schema = read_with_file_schema(spark, data, "exam_results").schema
    metrics.logger.info("Exam result columns: %s", file_schema.toDDL())
    return profile_text_columns(
        _read_results_table(spark, data, "subject", "year", "score", "grade")
    )


def exam_year_pivot(
    spark: SparkSession,
    data: InputSource,
    first_year: int = 2004,
    last_year: int = 2011,
) -> DataFrame:
    """Pivot each subject's mean score and standard deviation by year."""
    results_df = _read_results_like_csv(spark, data, "subject", "year", "score")
    return summaries.year_pivot(results_df, range(first_year, last_year + 1))


def exam_year_pivot_discovered(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Write the subject-by-year pivot for all years in the data, and return it in long format."""
    results_df = _read_results_table(spark, data, "subject", "year", "score")
    return summaries.publish_year_pivot(results_df, output or create_scratch_dir(spark))


def exam_score_range(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report each subject's maximum and minimum score as integers."""
    return summaries.score_range(
        _read_results_like_csv(spark, data, "subject", "score")
    )


def exam_grade_groups(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count results per subject and grade using SQL, with the year of each group's first result."""
    return summaries.grade_groups_in_sql(_read_results_like_csv(spark, data))


def exam_subject_trends(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compare each subject's mean score and share of top grades year over year."""
    return summaries.subject_trends(
        _read_results_table(spark, data, "subject", "year", "score", "grade")
    )


def exam_score_quartiles(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute exact score quartiles per subject and year, for setting grade boundaries."""
    return standing.quartiles(
        _read_results_table(spark, data, "subject", "year", "score")
    )


def exam_score_standing(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute each result's rank and percentile within its subject and year."""
    return standing.rank_scores(
        _read_results_table(spark, data, "result_id", "subject", "year", "score")
    )


def exam_top_students(
    spark: SparkSession, data: InputSource, places: int = 3
) -> DataFrame:
    """List the top students per subject and year, including ties."""
    results_df = _read_results_table(
        spark, data, "student_id", "subject", "year", "score"
    )
    return standing.top_students(results_df, places)


def student_transcripts(spark: SparkSession, data: InputSource) -> DataFrame:
    """Summarise each student's results using their latest attempt in each subject."""
    return transcripts.transcripts(_read_results_table(spark, data))


def exam_resit_gains(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute score gains per subject for students who resit it in a later year."""
    results_df = _read_results_table(
        spark, data, "student_id", "subject", "year", "score"
    )
    return transcripts.resit_gains(results_df)


def exam_grade_mismatches(spark: SparkSession, data: InputSource) -> DataFrame:
    """List results whose grade is inconsistent with their score, for the exam office to review."""
    results_df = _read_results_table(
        spark, data, "result_id", "subject", "score", "grade"
    )
    return grading.grade_mismatches(results_df)


def subject_correlations(
    spark: SparkSession, data: InputSource, min_students: int = 10
) -> DataFrame:
    """Compute pairwise correlations of students' scores between subjects."""
    results_df = _read_results_table(spark, data, "student_id", "subject", "score")
    return correlations.subject_correlations(results_df, min_students)


def subject_combinations(
    spark: SparkSession,
    data: InputSource,
    min_students: int = 10,
    min_share: float = 0.01,
) -> DataFrame:
    """Find sets of subjects that are frequently taken together, for timetable planning."""
    results_df = _read_results_table(spark, data, "student_id", "subject")
    return combinations.frequent_combinations(results_df, min_students, min_share)


def subject_difficulty(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate each subject's mean score, adjusted for student ability."""
    return difficulty.subject_difficulty(
        _read_results_table(spark, data, "student_id", "subject", "score")
    )


def exam_validate(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Write valid results to a typed table, and quarantine the rest with a rejection reason."""
    return validation.validate(
        _read_raw_results(spark, data), output or create_scratch_dir(spark)
    )


def exam_csv_read(spark: SparkSession, data: InputSource) -> DataFrame:
    """Parse uploaded CSV files into string columns, tolerating ragged rows and blank lines."""
    return uploads.parse_uploads(read_table(spark, data, "exam_uploads")).drop(
        "line_no"
    )


def exam_upload_schemas(spark: SparkSession, data: InputSource) -> DataFrame:
    """Infer each uploaded file's schema: header names, extra columns and data types."""
    return upload_schemas.infer_file_schemas(read_table(spark, data, "exam_uploads"))


def exam_result_history(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Write each result's version history with raw values, and quarantine invalid records."""
    upload_lines_df = read_table(spark, data, "exam_uploads")
    return history.publish_history(
        _read_raw_results(spark, data),
        upload_lines_df,
        output or create_scratch_dir(spark),
    )


def exam_upload_merge(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Upsert the uploads into the current results table, running the initial load if needed."""
    current_table = uploads.CurrentResults(spark, output or create_scratch_dir(spark))
    if not current_table.exists():
        current_table.load(_read_raw_results(spark, data))
    current_table.merge(read_table(spark, data, "exam_uploads"))
    return current_table.read()


def _load_train_test_split(
    spark: SparkSession, data: InputSource, hold_out_every: int
) -> prediction.TrainTestSplit:
    is_held_out = F.col("result_id") % hold_out_every == 0
    return prediction.build_features(_read_results_table(spark, data), is_held_out)


def exam_score_prediction(
    spark: SparkSession, data: InputSource, hold_out_every: int = 5
) -> DataFrame:
    """Train a model to predict missing scores, and log its error on the test set."""
    predictions_df = checkpoint(
        prediction.predict_scores(_load_train_test_split(spark, data, hold_out_every))
    )
    metrics.report(
        "Score prediction", prediction.evaluate_score_predictions(predictions_df)
    )
    return predictions_df.drop("baseline")


def exam_pass_prediction(
    spark: SparkSession, data: InputSource, hold_out_every: int = 5
) -> DataFrame:
    """Train a model to predict the probability of an A+, and log its metrics on the test set."""
    predictions_df = checkpoint(
        prediction.predict_top_grades(
            _load_train_test_split(spark, data, hold_out_every)
        )
    )
    metrics.report(
        "Top grade prediction",
        prediction.evaluate_top_grade_predictions(predictions_df),
    )
    return predictions_df
