"""One entry point that writes the standard exam, log and measurement reports."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.exams.jobs import (
    exam_filter_numeric_year,
    exam_filter_text_year,
    exam_pass_flag,
)
from lectern.logs.jobs import log_month_totals_sql, message_level_counts, message_words
from lectern.measurements.jobs import measurement_roots, measurement_totals
from lectern.plans.lineage import create_scratch_dir
from lectern.sources.inputs import InputSource, fingerprint_inputs, read_table
from lectern.sources.stored import SnapshotTable

STANDARD_REPORTS = (
    exam_filter_text_year,
    exam_filter_numeric_year,
    log_month_totals_sql,
    exam_pass_flag,
    measurement_roots,
    measurement_totals,
    message_level_counts,
    message_words,
)
REQUIRED_COLUMNS = {
    "exam_results": ("result_id", "student_id", "subject", "year", "score", "grade"),
    "log_records": ("level", "datetime"),
    "measurements": ("measurement_id", "value"),
    "log_messages": ("message_id", "message"),
}


def run_all_reports(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Write each standard report in full to ``<output>/<report>``, and list their row counts.

    All inputs are checked before anything is written. A report that was already written from the
    very same input files is left alone, so a restart does only what is missing. The reports are
    written side by side, so that the cluster does not idle while one of them finishes.
    """
    for name, columns in REQUIRED_COLUMNS.items():
        read_table(spark, data, name, *columns)
    output = output or create_scratch_dir(spark)
    label = f"input-{fingerprint_inputs(spark, data, *REQUIRED_COLUMNS)}"

    def write(position: int) -> DataFrame:
        report = STANDARD_REPORTS[position - 1]
        table = SnapshotTable(spark, f"{output}/{report.__name__}")
        current = table.current()
        up_to_date = current is not None and current.label == label
        written = (
            table.read() if up_to_date else table.publish(report(spark, data), label)
        )
        return written.agg(
            F.lit(position).alias("position"),
            F.lit(report.__name__).alias("report"),
            F.count("*").alias("row_count"),
        )

    with ThreadPoolExecutor(len(STANDARD_REPORTS)) as pool:
        writes = [
            pool.submit(inheritable_thread_target(spark)(write), position)
            for position in range(1, len(STANDARD_REPORTS) + 1)
        ]
    return reduce(DataFrame.union, [done.result() for done in writes]).orderBy(
        "position"
    )
