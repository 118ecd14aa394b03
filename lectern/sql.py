"""Ad hoc SQL queries over the input tables."""

from pyspark.sql import DataFrame, SparkSession

from lectern.exams.results import RESULTS_VIEW, register_passed
from lectern.functions.times import register_month_name
from lectern.logs.months import LOG_VIEW
from lectern.sources.inputs import InputSource, MissingInputError, read_with_file_schema
from lectern.sources.schemas import TABLES

VIEW_ALIASES = {"exam_results": RESULTS_VIEW, "log_records": LOG_VIEW}


def register_views(spark: SparkSession, data: InputSource) -> None:
    """Register a temp view for each available input table and its :data:`VIEW_ALIASES` entry.

    Also registers the SQL functions ``passed(score)`` and ``month_name_of(datetime)``.
    """
    for table_name in TABLES:
        try:
            df = read_with_file_schema(spark, data, table_name)
        except MissingInputError:
            continue
        df.createOrReplaceTempView(table_name)
        if table_name in VIEW_ALIASES:
            df.createOrReplaceTempView(VIEW_ALIASES[table_name])
    register_passed(spark)
    register_month_name(spark)


def run_sql(spark: SparkSession, data: InputSource, query: str) -> DataFrame:
    """Run a SQL query against the views created by :func:`register_views`."""
    register_views(spark, data)
    return spark.sql(query)
