"""Data profiling for string columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.numbers import whole_number


def profile_text_columns(rows: DataFrame) -> DataFrame:
    """Return one row per column with its total, null, empty, numeric and distinct counts.

    The table is scanned once, and each distinct value is checked once.
    """
    value = F.col("value")
    conditions = {
        "row_count": F.lit(True),
        "null_count": value.isNull(),
        "empty_count": value == "",
        "numeric_count": whole_number(value).isNotNull(),
    }
    profiles = (
        rows.unpivot([], rows.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            *[
                F.sum(F.when(cond, F.col("count"))).alias(name)
                for name, cond in conditions.items()
            ],
            F.count(value).alias("distinct_count"),
        )
    )
    name_col = F.explode(F.lit(rows.columns)).alias("column_name")
    column_names = rows.sparkSession.range(1, numPartitions=1).select(name_col)
    return column_names.join(profiles, "column_name", "left").fillna(0)
