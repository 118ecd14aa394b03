"""Measurement jobs. Each takes a Spark session and the location of the input tables."""

from pyspark.sql import DataFrame, SparkSession

from lectern.measurements import statistics
from lectern.sources.inputs import InputSource, read_table


def measurement_totals(spark: SparkSession, data: InputSource) -> DataFrame:
    """Sum and count the measurements."""
    return statistics.totals(read_table(spark, data, "measurements", "value"))


def measurement_roots(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return each measurement with its square root."""
    return statistics.with_square_roots(read_table(spark, data, "measurements"))


def approx_measurement_quantiles(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate the percentiles of the measurements without sorting them."""
    return statistics.estimate_percentiles(
        read_table(spark, data, "measurements", "value")
    )
