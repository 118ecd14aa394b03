"""Totals, square roots and percentiles of a ``value`` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERCENTS = (1, 5, 25, 50, 75, 95, 99)

_RANK_ACCURACY = 4000


def totals(measurements: DataFrame, decimals: int | None = None) -> DataFrame:
    """Return one row with the values' ``total``, ``row_count`` and non-null ``value_count``.

    The last digits of a floating-point sum depend on row order. For values with a fixed number
    of decimal places, pass ``decimals`` to get an exact, deterministic sum.
    """
    value = F.col("value")
    addend = value if decimals is None else value.cast(f"decimal(38,{decimals})")
    return measurements.agg(
        F.sum(addend).cast("double").alias("total"),
        F.count("*").alias("row_count"),
        F.count(value).alias("value_count"),
    )


def with_square_roots(measurements: DataFrame) -> DataFrame:
    """Add a ``root`` column with the square root of each value, or NaN for negative values."""
    return measurements.withColumn("root", F.sqrt("value"))


def estimate_percentiles(
    measurements: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute approximate percentiles in a single pass, ignoring null and NaN.

    The rank error is at most 1/4000 of ``value_count``. With no values, ``estimate`` is null.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = measurements.dropna(subset="value").agg(
        F.percentile_approx("value", probabilities, _RANK_ACCURACY).alias("estimates"),
        F.count("*").alias("value_count"),
    )
    exploded = summary.select(
        F.posexplode(F.lit(list(percentiles))).alias("place", "pct"), "*"
    )
    return exploded.select(
        "pct", F.get("estimates", "place").alias("estimate"), "value_count"
    )
