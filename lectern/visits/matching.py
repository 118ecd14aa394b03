"""Join visits with users, and audit the join cardinality in advance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import salted_join

# Placeholder for a missing user name.
DEFAULT_NAME = "blank"


def join_visits_with_users(
    visits: DataFrame, users: DataFrame, how: str, null_safe: bool = False
) -> DataFrame:
    """Return ``user_id``, ``visits`` and ``name`` per matching pair; duplicate join keys fan out.

    Left and full joins also keep unmatched visits, uppercase the names and fill missing names
    with ``BLANK``. Right and full joins also keep unmatched users and fill missing visit counts
    with 0.
    """
    counts = visits.select("user_id", "visits")
    names = users.select("user_id", "name")
    joined = salted_join(counts, names, "user_id", how, null_safe)
    if how in ("left", "full"):
        # The UNICODE collation makes uppercasing independent of the JVM's default locale.
        name = F.collate(F.coalesce("name", F.lit(DEFAULT_NAME)), "UNICODE")
        joined = joined.withColumn("name", F.upper(name).cast("string"))
    if how in ("right", "full"):
        joined = joined.fillna(0, "visits")
    return joined


def audit_join(visits: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row with each table's unmatched row counts and each join type's output size.

    Uses row counts per join key, so it stays cheap even when the join itself would explode.
    ``cartesian_rows`` is a decimal because billions of rows on each side would overflow 64 bits.
    """
    tagged_keys = visits.select("user_id", F.lit(True).alias("is_visit")).union(
        users.select("user_id", F.lit(False))
    )
    key_counts = tagged_keys.groupBy("user_id").agg(
        F.count_if("is_visit").alias("visit_rows"),
        F.count_if(~F.col("is_visit")).alias("user_rows"),
    )
    return audit_join_from_counts(key_counts)


def audit_join_from_counts(key_counts: DataFrame) -> DataFrame:
    """Compute :func:`audit_join` metrics from ``visit_rows`` and ``user_rows`` per ``user_id``."""
    visit_rows = F.col("visit_rows")
    user_rows = F.col("user_rows")
    is_anonymous = F.col("user_id").isNull()
    is_matched = ~is_anonymous & (visit_rows > 0) & (user_rows > 0)

    def sum_if(value: Column, condition: Column | bool = True) -> Column:
        return F.coalesce(F.sum(F.when(F.lit(condition), value)), F.lit(0))

    inner_rows = sum_if(visit_rows * user_rows, is_matched)
    left_rows = inner_rows + sum_if(visit_rows, ~is_matched)
    unmatched_user_rows = sum_if(user_rows, ~is_matched)
    cartesian_rows = sum_if(visit_rows).cast("decimal(19,0)") * sum_if(user_rows).cast(
        "decimal(19,0)"
    )
    return key_counts.agg(
        F.count_if(is_matched).alias("matched_ids"),
        sum_if(visit_rows, is_anonymous).alias("anonymous_rows"),
        sum_if(visit_rows, ~is_matched & ~is_anonymous).alias("orphan_rows"),
        unmatched_user_rows.alias("idle_rows"),
        inner_rows.alias("inner_rows"),
        left_rows.alias("left_rows"),
        (inner_rows + unmatched_user_rows).alias("right_rows"),
        (left_rows + unmatched_user_rows).alias("full_rows"),
        cartesian_rows.cast("decimal(38,0)").alias("cartesian_rows"),
    )
