"""Forecasting the number of log records per day."""

import math
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.logs.records import filter_valid_timestamps, count_distinct_records
from lectern.plans.lineage import checkpoint

BASELINE_DAYS = 364

_YEAR_DAYS = 365.25
_YEARLY_FOURIER_ORDER = 2
# Regularisation strength, in days of training data. Shrinks a short history towards its mean.
_PRIOR_DAYS = 1.0
# Scale down trend and seasonality features so they are regularised more than weekday features.
_LONG_TERM_FEATURE_SCALE = 0.2
# The sample weight is halved for a day of this age, and for an empty day in a gap of this length.
_HALF_WEIGHT_AGE = 4 * _YEAR_DAYS
_HALF_WEIGHT_GAP_DAYS = 14
# Days with over twice the busy-day volume are outliers; their weight falls as their volume grows.
_BUSY_DAY_QUANTILE = 0.9
_OUTLIER_FACTOR = 2


def compute_daily_volume(
    records: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Count the ``actual`` records per ``day`` offset from ``start``, zero-filling empty days.

    The series runs from the first record (negative offsets) until ``horizon_days`` days from
    ``start``. For an empty day before ``start``, ``silence`` is the length of the gap containing
    it, measured as of ``start``.
    """
    day = F.col("day")
    day_offset = F.datediff(F.col("logged_at").cast("date"), F.lit(start)).alias("day")
    counts = count_distinct_records(
        filter_valid_timestamps(records), [day_offset], "actual"
    ).filter(day < horizon_days)
    forecast_days = records.sparkSession.range(horizon_days).select(
        F.col("id").cast("int").alias("day")
    )
    # An unpartitioned window is safe here: four-digit years span fewer than four million days.
    next_day = F.lead(day, default=horizon_days).over(Window.orderBy(day))
    spans = counts.join(forecast_days, "day", "full").withColumn(
        "gap", next_day - day - 1
    )
    gap_offset = F.col("after")
    return checkpoint(
        spans.withColumn("after", F.explode(F.sequence(F.lit(0), "gap"))).select(
            (day + gap_offset).alias("day"),
            F.date_add(F.lit(start), day + gap_offset).alias("log_date"),
            F.zeroifnull(F.when(gap_offset == 0, F.col("actual"))).alias("actual"),
            F.when(gap_offset > 0, F.col("gap")).otherwise(0).alias("silence"),
        )
    )


def forecast_volume(volume: DataFrame) -> DataFrame:
    """Return a ``forecast`` and ``baseline`` for each horizon day of :func:`compute_daily_volume`.

    The model is a single regularised Poisson regression on weekday, trend and yearly seasonality,
    fitted to all available history regardless of length. Old days are down-weighted, as are
    outliers and long gaps, such as the decades after a clock reset to 1970. With no history the
    forecast is 0. The baseline is the mean of the last 364 days.
    """
    day, actual = F.col("day"), F.col("actual")
    is_past = day < 0
    base_weight = _decay_weight(day, _HALF_WEIGHT_AGE) * _decay_weight(
        F.col("silence"), _HALF_WEIGHT_GAP_DAYS
    )
    total_weight, busy_day_volume, recent_total = (
        volume.filter(is_past)
        .agg(
            F.sum(base_weight),
            F.percentile(F.nullifzero(actual), _BUSY_DAY_QUANTILE),
            F.sum(F.when(day >= -BASELINE_DAYS, actual)),
        )
        .first()
    )
    predictions = volume.withColumn("forecast", F.lit(0.0))
    if total_weight:
        outlier_ratio = F.greatest(
            actual / (_OUTLIER_FACTOR * busy_day_volume), F.lit(1.0)
        )
        feature_columns = _build_features(day)
        assembler = VectorAssembler(
            inputCols=list(feature_columns), outputCol="features"
        )
        features = assembler.transform(
            volume.withColumns(
                {**feature_columns, "weight": base_weight / outlier_ratio**2}
            )
        )
        regression = GeneralizedLinearRegression(
            family="poisson",
            labelCol="actual",
            weightCol="weight",
            predictionCol="forecast",
            regParam=_PRIOR_DAYS / total_weight,
        )
        predictions = regression.fit(features.filter(is_past)).transform(features)
    baseline = F.lit((recent_total or 0) / BASELINE_DAYS).alias("baseline")
    return predictions.filter(~is_past).select(
        "log_date", "actual", "forecast", baseline
    )


def _decay_weight(days: Column, half_weight_days: float) -> Column:
    return 1 / (1 + (days / half_weight_days) ** 2)


def _build_features(day: Column) -> dict[str, Column]:
    weekday_features = {
        f"weekday_{n}": (F.pmod(day, F.lit(7)) == n).cast("double") for n in range(7)
    }
    # The trend is roughly in years for recent days, but saturates to limit very old days' leverage.
    long_term_features = {
        "growth": F.tanh(day / _HALF_WEIGHT_AGE) * (_HALF_WEIGHT_AGE / _YEAR_DAYS)
    }
    for harmonic in range(1, _YEARLY_FOURIER_ORDER + 1):
        angle = day * (2 * math.pi * harmonic / _YEAR_DAYS)
        long_term_features |= {
            f"sine_{harmonic}": F.sin(angle),
            f"cosine_{harmonic}": F.cos(angle),
        }
    return weekday_features | {
        name: feature * _LONG_TERM_FEATURE_SCALE
        for name, feature in long_term_features.items()
    }


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors of the forecast and the baseline."""
    return forecast.agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_error"),
    )
