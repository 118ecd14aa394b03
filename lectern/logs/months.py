"""Counts of log records by level and calendar month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lectern.functions.times import (
    MONTH_NAMES,
    month_name,
    parse_time,
    register_month_name,
)
from lectern.logs.records import filter_valid_timestamps, count_distinct_records
from lectern.operators.pivots import get_pivot_values, pivot_wider
from lectern.operators.ranking import build_numbered_report
from lectern.plans.lineage import checkpoint

# The log's temporary view name, and the schema used to validate its rows for SQL queries.
LOG_VIEW = "log_data"
LOG_SCHEMA = StructType(
    [
        StructField("level", StringType(), nullable=False),
        StructField("datetime", StringType(), nullable=False),
    ]
)


def _month_number() -> Column:
    return F.month(parse_time(F.col("datetime"))).alias("monthnum")


def with_month_labels(records: DataFrame) -> DataFrame:
    """Replace ``datetime`` with its ``month`` name and ``monthnum``; both are null if invalid."""
    other_columns = records.drop("datetime").columns
    with_month_number = records.select(*other_columns, _month_number())
    return with_month_number.select(
        *other_columns, month_name(F.col("monthnum")).alias("month"), "monthnum"
    )


def count_by_month(records: DataFrame) -> DataFrame:
    """Count rows per ``level`` and ``monthnum`` across all years, as ``total``."""
    return records.groupBy("level", _month_number()).agg(F.count("*").alias("total"))


def build_month_report(records: DataFrame) -> DataFrame:
    """Return counts per level and month name, sorted by calendar month then level, nulls first."""
    output_columns = ["level", month_name(F.col("monthnum")).alias("month"), "total"]
    return build_numbered_report(
        count_by_month(records), ["monthnum", "level"], output_columns
    )


def pivot_by_month(records: DataFrame, only_months_present: bool = False) -> DataFrame:
    """Pivot counts to one row per level, with a column per month plus an ``undated`` column.

    Empty cells are null. By default the output schema is fixed. With ``only_months_present`` the
    months are inferred from the data, so a log covering a single term has no empty month columns.
    """
    counts = count_by_month(records)
    months = range(1, len(MONTH_NAMES) + 1)
    if only_months_present:
        counts = checkpoint(counts)
        months = get_pivot_values(counts, "monthnum")

    def get_column_name(_measure: str, month: int | None) -> str:
        return MONTH_NAMES[month - 1].lower() if month else "undated"

    return pivot_wider(counts, "level", "monthnum", [*months, None], get_column_name)


def count_by_level_sql(records: DataFrame) -> DataFrame:
    """Register the ``log_data`` temporary view and count non-null datetimes per level."""
    records.createOrReplaceTempView(LOG_VIEW)
    counts = records.sparkSession.sql(
        f"SELECT level, count(datetime) AS total FROM {LOG_VIEW} GROUP BY level"
    )
    return build_numbered_report(counts, ["level"], counts.columns)


def count_by_month_sql(validated_records: DataFrame) -> DataFrame:
    """Count rows per level, month name and ``broken`` flag in a single pass.

    Also registers the valid rows as the ``log_data`` temporary view.
    """
    spark = validated_records.sparkSession
    validated_records.filter("NOT broken").drop("broken").createOrReplaceTempView(
        LOG_VIEW
    )
    register_month_name(spark)
    return spark.sql(
        """
        WITH labelled AS (SELECT broken, level, month_name_of(datetime) AS month FROM {checked})
        SELECT broken, level, month, count(*) AS total FROM labelled GROUP BY broken, level, month
        """,
        checked=validated_records,
    )


def build_calendar_rollup(records: DataFrame) -> DataFrame:
    """Count distinct records with valid timestamps per level and month, with subtotals.

    The ``grain`` column identifies each row's aggregation level.
    """
    calendar_columns = [
        F.year("logged_at").alias("year"),
        F.month("logged_at").alias("monthnum"),
    ]
    monthly_counts = count_distinct_records(
        filter_valid_timestamps(records), ["level", *calendar_columns], "total"
    )
    grain = (
        F.when(F.grouping("monthnum") == 0, "month")
        .when(F.grouping("year") == 0, "year")
        .otherwise("level")
    )
    grouping_sets = [["level", "year", "monthnum"], ["level", "year"], ["level"]]
    by_level = monthly_counts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        grain.alias("grain"), F.sum("total").alias("total")
    )
    # A grouping set yields no row for an empty log, but the grand total must always be present.
    grand_total = monthly_counts.agg(
        F.lit("all").alias("grain"), F.coalesce(F.sum("total"), F.lit(0)).alias("total")
    )
    return by_level.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", *monthly_counts.columns
    )
