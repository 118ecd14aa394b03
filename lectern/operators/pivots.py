"""Pivot and unpivot tables between long and wide format."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PIVOT_VALUES = 10_000

ColumnNamer = Callable[[str, Any], str]


class TooManyValuesError(ValueError):
    """Raised when a column has too many distinct values to pivot on."""


def get_pivot_values(
    rows: DataFrame, column: str, limit: int = MAX_PIVOT_VALUES
) -> list:
    """Return the column's distinct non-null values, ascending. Raise if more than ``limit``."""
    distinct_rows = (
        rows.select(column).dropna().distinct().orderBy(column).take(limit + 1)
    )
    if len(distinct_rows) > limit:
        raise TooManyValuesError(
            f"Cannot pivot on {column}: it has over {limit} values."
        )
    return [row[0] for row in distinct_rows]


def pivot_wider(
    long_df: DataFrame,
    key: str,
    column: str,
    values: Sequence,
    column_namer: ColumnNamer,
) -> DataFrame:
    """Pivot to one row per ``key``, with a ``column_namer(measure, value)`` column per pair.

    ``long_df`` has one row per key and value of ``column``; its other columns are the measures.
    ``values`` may include ``None``. Missing combinations are null, and a key with no rows
    matching ``values`` still appears in the output.
    """
    if not values:
        return long_df.select(key).distinct()
    measures = [name for name in long_df.columns if name not in (key, column)]
    wide_df = (
        long_df.groupBy(key)
        .pivot(column, list(values))
        .agg(*[F.first(m) for m in measures])
    )
    return wide_df.toDF(
        key, *[column_namer(measure, value) for value in values for measure in measures]
    )


def pivot_longer(
    wide_df: DataFrame,
    key: str,
    column: str,
    values: Sequence,
    measures: Sequence[str],
    column_namer: ColumnNamer,
) -> DataFrame:
    """Unpivot to one row per key and value, keeping nulls. Inverse of :func:`pivot_wider`."""
    structs = [
        F.struct(
            F.lit(value).alias(column),
            *[wide_df[column_namer(m, value)].alias(m) for m in measures],
        )
        for value in values
    ]
    return wide_df.select(key, F.inline(F.array(*structs)))
