"""Predict an exam result's score and top-grade probability from all other results.

A model with one coefficient per student would not fit on a single machine. Instead, students and
exams are encoded as distributed aggregate features, and a small regression is fitted on those.
"""

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.exams.results import MAX_SCORE, MIN_SCORE, TOP_GRADE, parse_valid_score
from lectern.functions.numbers import whole_number
from lectern.operators.joins import lookup_join
from lectern.plans.lineage import prevent_pushdown
from lectern.plans.sizes import Measured, materialize_with_stats

_EXAM_KEY = ("subject", "year")
_SCORE_MIDPOINT = (MIN_SCORE + MAX_SCORE) / 2
# Smoothing weights, in pseudo-observations, that shrink small groups towards their parent mean.
_EXAM_PRIOR_WEIGHT = 20
_STUDENT_PRIOR_WEIGHT = 1
_REG_PARAM = 1e-4
_ROC_BINS = 100_000


class TrainTestSplit(NamedTuple):
    """Feature DataFrames for the training and held-out sets."""

    training: DataFrame
    held_out: DataFrame


def build_features(results: DataFrame, is_held_out: Column) -> TrainTestSplit:
    """Build the ``score`` and ``top`` grade labels, two features and a ``baseline`` per result.

    ``level`` is the smoothed mean score of the exam (subject and year). ``ability`` is the
    student's smoothed mean residual from ``level`` over their *other* results (leave-one-out).
    ``baseline`` is the global mean score. Held-out results are excluded from all three. Unseen
    exams default to the baseline, and unseen students to 0.
    """
    labeled_df = results.fillna("", _EXAM_KEY).select(
        "result_id",
        "student_id",
        *_EXAM_KEY,
        is_held_out.alias("held_out"),
        (F.col("grade") == TOP_GRADE).alias("top"),
        prevent_pushdown(parse_valid_score(F.col("score"))).alias("score"),
    )
    train_score = F.when(~F.col("held_out"), F.col("score"))
    encoded_df = lookup_join(
        labeled_df, _exam_mean_scores(labeled_df, train_score), _EXAM_KEY
    ).drop(*_EXAM_KEY)
    train_df = encoded_df.filter(~F.col("held_out"))
    residual = train_score - F.col("level")
    student_stats = materialize_with_stats(
        train_df.groupBy("student_id").agg(
            F.sum(residual).alias("lead"), F.count(residual).alias("marks")
        )
    )
    other_residual_sum = F.col("lead") - F.zeroifnull(residual)
    other_count = F.col("marks") - residual.isNotNull().cast("int")
    ability = F.zeroifnull(
        other_residual_sum / (other_count + _STUDENT_PRIOR_WEIGHT)
    ).alias("ability")

    def add_student_features(df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            df, student_stats, ["student_id"], "left", probe=results
        )
        return joined_df.select(
            "result_id", "score", "top", "level", ability, "baseline"
        )

    return TrainTestSplit(
        add_student_features(train_df),
        add_student_features(encoded_df.filter("held_out")),
    )


def _exam_mean_scores(labeled_df: DataFrame, train_score: Column) -> DataFrame:
    """Compute the smoothed mean ``level`` per raw exam key, pooling variants of the same key."""
    exam_stats = materialize_with_stats(
        labeled_df.groupBy(*_EXAM_KEY).agg(
            F.coalesce(F.sum(train_score), F.lit(0)).alias("points"),
            F.count(train_score).alias("marks"),
        ),
        mean=F.coalesce(
            F.try_divide(F.sum("points"), F.sum("marks")), F.lit(_SCORE_MIDPOINT)
        ),
    )
    normalized_subject = F.lower(F.trim("subject"))
    smoothed_mean = baseline = F.lit(exam_stats.totals["mean"])
    for keys in (
        [normalized_subject],
        [normalized_subject, whole_number(F.col("year"))],
    ):
        window = Window.partitionBy(*keys)
        score_sum = F.sum("points").over(window)
        score_count = F.sum("marks").over(window)
        smoothed_mean = (score_sum + _EXAM_PRIOR_WEIGHT * smoothed_mean) / (
            score_count + _EXAM_PRIOR_WEIGHT
        )
    return exam_stats.rows.select(
        *_EXAM_KEY, smoothed_mean.alias("level"), baseline.alias("baseline")
    )


def _build_training_set(split: TrainTestSplit, label_col: str) -> Measured:
    """Build the training set, with the ``lowest`` and ``highest`` label in its totals.

    Examples with the same rounded features and label collapse into one row with a ``weight``, so
    the regression iterates over a table of bounded size regardless of the input size.
    """
    weighted_df = (
        split.training.filter(F.col(label_col).isNotNull())
        .groupBy(
            F.rint("level").alias("level"),
            F.rint("ability").alias("ability"),
            F.col(label_col).cast("double").alias("label"),
        )
        .agg(F.count("*").alias("weight"))
    )
    return materialize_with_stats(
        weighted_df, lowest=F.min("label"), highest=F.max("label")
    )


def _constant_prediction(training_set: Measured, default: float) -> Column | None:
    """Return a constant prediction if the labels are absent or all equal, otherwise None."""
    min_label = training_set.totals["lowest"]
    max_label = training_set.totals["highest"]
    return (
        F.lit(min_label if training_set.count else default)
        if min_label == max_label
        else None
    )


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression, training_set: Measured
) -> Column:
    """Fit a linear predictor and return it as a Column, so scoring needs no vectors or model."""
    features = array_to_vector(F.array("level", "ability"))
    model = estimator.fit(training_set.rows.withColumn("features", features))
    level_coef, ability_coef = model.coefficients.toArray().tolist()
    return (
        model.intercept + level_coef * F.col("level") + ability_coef * F.col("ability")
    )


def predict_scores(split: TrainTestSplit) -> DataFrame:
    """Return the ``actual``, ``predicted`` and ``baseline`` score for each held-out result."""
    training_set = _build_training_set(split, "score")
    prediction = _constant_prediction(training_set, default=_SCORE_MIDPOINT)
    if prediction is None:
        raw_prediction = _fit_linear_predictor(
            LinearRegression(weightCol="weight", regParam=_REG_PARAM), training_set
        )
        prediction = F.least(
            F.greatest(raw_prediction, F.lit(MIN_SCORE)), F.lit(MAX_SCORE)
        )
    return split.held_out.select(
        "result_id",
        F.col("score").alias("actual"),
        prediction.alias("predicted"),
        "baseline",
    )


def predict_top_grades(split: TrainTestSplit) -> DataFrame:
    """Return the top-grade label and its predicted ``probability`` for each held-out result."""
    training_set = _build_training_set(split, "top")
    probability = _constant_prediction(training_set, default=0.5)
    if probability is None:
        log_odds = _fit_linear_predictor(
            LogisticRegression(weightCol="weight", regParam=_REG_PARAM), training_set
        )
        probability = 1 / (1 + F.exp(-log_odds))
    return split.held_out.select(
        "result_id", F.col("top").alias("actual"), probability.alias("probability")
    )


def evaluate_score_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the root mean squared error (RMSE) of the model and of the baseline."""
    return predictions.agg(
        F.count("actual").alias("results"),
        F.sqrt(F.avg((F.col("predicted") - F.col("actual")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("baseline") - F.col("actual")) ** 2)).alias(
            "baseline_rmse"
        ),
    )


def evaluate_top_grade_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, mean predicted probability and actual top-grade rate.

    The ROC curve is computed from a histogram of the probabilities, rounded to five decimals.
    """
    positives = F.col("top")
    negatives = F.col("other")
    histogram_df = (
        predictions.dropna()
        .groupBy(F.rint(F.col("probability") * _ROC_BINS).alias("step"))
        .agg(
            F.count_if("actual").cast("double").alias("top"),
            F.count_if(~F.col("actual")).cast("double").alias("other"),
            F.sum("probability").alias("chances"),
        )
        .withColumn(
            "outranked", F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
        )
    )
    pair_count = F.sum(positives) * F.sum(negatives)
    return histogram_df.agg(
        F.sum(positives + negatives).cast("long").alias("results"),
        F.try_divide(F.sum(positives * F.col("outranked")), pair_count).alias(
            "area_under_roc"
        ),
        (F.sum("chances") / F.sum(positives + negatives)).alias("mean_probability"),
        (F.sum(positives) / F.sum(positives + negatives)).alias("top_share"),
    )
