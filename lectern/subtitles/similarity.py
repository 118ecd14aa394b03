"""Find and cluster courses that share their most characteristic words.

Joining on single words would pair up all courses that use a common word. Instead, every
combination of ``min_shared`` signature words is used as a blocking key. Two courses share a key if
and only if they are related, so blocking produces no false negatives or false positives.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.graphs import connected_components
from lectern.operators.joins import lookup_join, salted_join
from lectern.operators.ranking import get_top_n_per_group
from lectern.plans.lineage import checkpoint
from lectern.plans.sizes import get_shuffle_partitions
from lectern.subtitles.courses import (
    count_words_with_course_frequency,
    filter_course_lines,
)

SIGNATURE_SIZE = 10
MIN_SHARED_WORDS = 3


def build_signatures(lines: DataFrame) -> DataFrame:
    """Build each course's ``signature``, a sorted array of its top-ranked words.

    Words are ranked by their count divided by the number of courses that use them. Words unique to
    one course are dropped after the top words are selected, since they cannot be shared.
    """
    order_by = [(F.col("total") / F.col("courses")).desc(), "word"]
    top_words = get_top_n_per_group(
        count_words_with_course_frequency(lines),
        ["course_id"],
        order_by,
        SIGNATURE_SIZE,
    )
    signature = F.sort_array(F.collect_list("word")).alias("signature")
    return top_words.filter(F.col("courses") > 1).groupBy("course_id").agg(signature)


def find_related_pairs(
    course_signatures: DataFrame, min_shared: int = MIN_SHARED_WORDS
) -> DataFrame:
    """Return all course pairs that share at least ``min_shared`` signature words, with the words.

    Signatures are deduplicated before comparison, so duplicate courses add no cost until the
    matches are expanded into course pairs. That expansion is distributed across all tasks.
    """
    courses = checkpoint(
        course_signatures.withColumn("text", F.array_join("signature", " "))
    )
    keyed_signatures = checkpoint(
        _explode_blocking_keys(courses.drop("course_id").distinct(), min_shared)
    )
    other_signatures = keyed_signatures.select("key", F.col("signature").alias("other"))
    shared_words = F.array_intersect("signature", "other")
    # Signatures that share more words match on several keys; deduplicate by keeping the first key.
    signature_pairs = (
        salted_join(keyed_signatures, other_signatures, "key")
        .filter(F.col("key") == F.array_join(F.slice(shared_words, 1, min_shared), " "))
        .select(
            "text",
            F.array_join("other", " ").alias("other"),
            shared_words.alias("shared_words"),
        )
    )
    left_courses = courses.select("text", F.col("course_id").alias("course_a"))
    right_courses = courses.select(
        F.col("text").alias("other"), F.col("course_id").alias("course_b")
    )
    left_matches = lookup_join(left_courses, signature_pairs, ["text"]).drop("text")
    left_matches = checkpoint(
        left_matches.repartition(
            get_shuffle_partitions(courses.sparkSession), "course_a"
        )
    )
    return (
        salted_join(left_matches, right_courses, "other")
        .filter(F.col("course_a") < F.col("course_b"))
        .withColumn("shared_count", F.size("shared_words"))
        .select("course_a", "course_b", "shared_count", "shared_words")
    )


def cluster_courses(
    courses: DataFrame, course_signatures: DataFrame, min_shared: int = MIN_SHARED_WORDS
) -> DataFrame:
    """Assign each ``course_id`` in ``courses`` to its connected component of related courses.

    Linking each course to the lowest course ID for each of its blocking keys gives the same
    components as linking all pairs, while keeping the number of edges linear.
    """
    course_keys = _explode_blocking_keys(
        checkpoint(course_signatures), min_shared
    ).drop("signature")
    hubs = (
        course_keys.groupBy("key")
        .agg(F.min("course_id").alias("hub"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    edges = lookup_join(course_keys, hubs, ["key"]).select("course_id", "hub")
    components = connected_components(edges).toDF("course_id", "family_id")
    component_sizes = components.groupBy("family_id").agg(
        F.count("*").alias("family_size")
    )
    return (
        filter_course_lines(courses)
        .select("course_id")
        .distinct()
        .join(
            lookup_join(components, component_sizes, ["family_id"]), "course_id", "left"
        )
        .select(
            "course_id",
            F.coalesce("family_id", "course_id").alias("family_id"),
            F.coalesce("family_size", F.lit(1)).alias("family_size"),
        )
    )


def _explode_blocking_keys(rows: DataFrame, min_shared: int) -> DataFrame:
    """Emit a row with a ``key`` for each ``min_shared``-word subset of the sorted ``signature``."""
    combinations_sql = ", ".join(
        f"array({', '.join(map(str, indices))})"
        for indices in combinations(range(SIGNATURE_SIZE), min_shared)
    )
    key_parts = [F.get("signature", F.col("places")[i]) for i in range(min_shared)]
    return (
        rows.repartition(get_shuffle_partitions(rows.sparkSession))
        .withColumn("places", F.explode(F.expr(f"array({combinations_sql})")))
        .filter(F.array_max("places") < F.size("signature"))
        .select(*rows.columns, F.concat_ws(" ", *key_parts).alias("key"))
    )
