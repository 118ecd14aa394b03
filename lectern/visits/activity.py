"""Per-user visit totals and monthly visitor metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.times import month_start
from lectern.operators.joins import cross_join
from lectern.operators.ranking import with_running_totals
from lectern.visits.matching import DEFAULT_NAME

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14


def get_display_names(users: DataFrame) -> DataFrame:
    """Return one ``name`` per user: the first in code point order, or ``blank`` if none exists."""
    return users.groupBy("user_id").agg(
        F.coalesce(F.min("name"), F.lit(DEFAULT_NAME)).alias("name")
    )


def aggregate_visits(visits: DataFrame) -> DataFrame:
    """Compute ``reports``, ``total_visits`` and ``last_counted_at`` per non-null ``user_id``."""
    return (
        visits.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("reports"),
            F.coalesce(F.sum("visits"), F.lit(0)).alias("total_visits"),
            F.max("counted_at").alias("last_counted_at"),
        )
    )


def rank_users(users: DataFrame, visits: DataFrame) -> DataFrame:
    """Rank all users by total visits, with the cumulative sum as ``running_visits``."""
    totals = aggregate_visits(visits).select("user_id", "total_visits")
    users_with_totals = (
        get_display_names(users)
        .join(totals, "user_id", "left")
        .fillna(0, "total_visits")
    )
    ranked = with_running_totals(
        users_with_totals,
        [F.desc("total_visits"), "user_id"],
        position=F.lit(1),
        running_visits=F.col("total_visits"),
    )
    return ranked.select(
        "position", "user_id", "name", "total_visits", "running_visits"
    )


def _with_month(visits: DataFrame) -> DataFrame:
    timestamped = visits.filter(F.col("counted_at").isNotNull())
    return timestamped.withColumn("month_start", month_start(F.col("counted_at")))


def _filter_valid_visits(visits: DataFrame) -> DataFrame:
    return _with_month(
        visits.filter(F.col("user_id").isNotNull() & (F.col("visits") > 0))
    )


def build_user_month_grid(users: DataFrame, visits: DataFrame) -> DataFrame:
    """Return ``visits`` for every combination of user and reported month, defaulting to 0.

    Each user's monthly totals are attached as a small map before the cross join, so the grid,
    by far the largest table here, is never shuffled.
    """
    reports = _with_month(visits)
    monthly_totals = (
        reports.groupBy("user_id", "month_start")
        .agg(F.sum("visits").alias("visits"))
        .groupBy("user_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month_start", "visits"))).alias(
                "sums"
            )
        )
    )
    users_with_totals = (
        users.select("user_id").distinct().join(monthly_totals, "user_id", "left")
    )
    grid = cross_join(users_with_totals, reports.select("month_start").distinct())
    month_visits = F.coalesce(F.try_element_at("sums", "month_start"), F.lit(0))
    return grid.select("user_id", "month_start", month_visits.alias("visits"))


def estimate_monthly_visitors(visits: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct visitors, with exact counts of valid ``reports``.

    The cumulative estimate merges one sketch per month, so its window covers only a few rows.
    """
    monthly_sketches = (
        _filter_valid_visits(visits)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("reports"),
            F.hll_sketch_agg("user_id", _HLL_BITS).alias("sketch"),
        )
    )
    cumulative_window = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly_sketches.select(
        "month_start",
        "reports",
        F.hll_sketch_estimate("sketch").alias("visitors"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "visitors_to_date"
        ),
    )


def compute_cohort_retention(visits: DataFrame) -> DataFrame:
    """Compute ``visitors`` and retained ``share`` per first-visit month and ``months_later``.

    Only reports with a non-null ``user_id`` and a positive visit count are included. Months in
    which a cohort has no visitors are omitted.
    """
    months_later = (
        F.months_between("month_start", "cohort").cast("int").alias("months_later")
    )
    cohort_size = F.max("visitors").over(Window.partitionBy("cohort"))
    return (
        _filter_valid_visits(visits)
        .groupBy("user_id")
        .agg(F.collect_set("month_start").alias("months"))
        .select(
            F.array_min("months").alias("cohort"),
            F.explode("months").alias("month_start"),
        )
        .groupBy("cohort", months_later)
        .agg(F.count("*").alias("visitors"))
        .withColumn("share", F.col("visitors") / cohort_size)
    )
