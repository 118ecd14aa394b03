"""Visit jobs. Each takes a Spark session and the location of the input tables."""

from pyspark.sql import DataFrame, SparkSession

from lectern.sources.inputs import InputSource, read_table
from lectern.visits import activity, matching


def _read_and_join_visits(
    spark: SparkSession, data: InputSource, how: str
) -> DataFrame:
    visits = read_table(spark, data, "site_visits", "user_id", "visits")
    return matching.join_visits_with_users(
        visits, read_table(spark, data, "site_users"), how
    )


def visits_users_inner(spark: SparkSession, data: InputSource) -> DataFrame:
    """Inner join visits with users to add user names to the visit counts."""
    return _read_and_join_visits(spark, data, "inner")


def visits_users_left(spark: SparkSession, data: InputSource) -> DataFrame:
    """Left join visits with users, uppercasing names and filling missing ones with BLANK."""
    return _read_and_join_visits(spark, data, "left")


def visits_users_right(spark: SparkSession, data: InputSource) -> DataFrame:
    """Right join visits with users, filling missing visit counts with 0."""
    return _read_and_join_visits(spark, data, "right")


def visits_users_full(spark: SparkSession, data: InputSource) -> DataFrame:
    """Full outer join visits with users, filling missing names and counts with defaults."""
    return _read_and_join_visits(spark, data, "full")


def visits_users_audit(spark: SparkSession, data: InputSource) -> DataFrame:
    """Reconcile visits with users and compute each join type's row count without running it."""
    visits = read_table(spark, data, "site_visits", "user_id")
    return matching.audit_join(visits, read_table(spark, data, "site_users", "user_id"))


def user_month_grid(spark: SparkSession, data: InputSource) -> DataFrame:
    """Cross join users with reported months, so that months without visits show as 0."""
    users = read_table(spark, data, "site_users", "user_id")
    return activity.build_user_month_grid(users, read_table(spark, data, "site_visits"))


def user_visit_ranking(spark: SparkSession, data: InputSource) -> DataFrame:
    """Rank all users by visits, with a running total that shows how concentrated traffic is."""
    users = read_table(spark, data, "site_users")
    return activity.rank_users(users, read_table(spark, data, "site_visits"))


def visitor_retention(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute monthly retention for each cohort of new visitors."""
    return activity.compute_cohort_retention(read_table(spark, data, "site_visits"))


def approx_monthly_visitors(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate monthly and cumulative distinct visitor counts."""
    return activity.estimate_monthly_visitors(read_table(spark, data, "site_visits"))
