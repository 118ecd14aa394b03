"""Stateful streaming aggregations that update a stored table on each micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.exams.uploads import parse_uploads
from lectern.functions.numbers import whole_number
from lectern.functions.times import from_epoch_hours, to_epoch_hours
from lectern.logs.messages import count_by_level
from lectern.logs.records import filter_valid_timestamps
from lectern.operators.joins import prefilter_by_keys
from lectern.plans.sizes import materialize_with_stats
from lectern.sources.schemas import INT, LONG, TEXT, TIME, build_schema
from lectern.sources.stored import SnapshotTable, UpsertTable
from lectern.streaming.runner import LiveTable
from lectern.subtitles.boring import keywords
from lectern.subtitles.words import get_top_words, count_words
from lectern.visits.activity import get_display_names, aggregate_visits
from lectern.visits.matching import DEFAULT_NAME

_RETAINED_SNAPSHOTS = 10


def _live_snapshot_table(aggregated_df: DataFrame, output_dir: str) -> LiveTable:
    """Publish a full snapshot on every micro-batch. Intended for low-cardinality aggregates."""
    table = SnapshotTable(
        aggregated_df.sparkSession, f"{output_dir}/table", aggregated_df.schema
    )

    def publish_snapshot(batch_df: DataFrame, label: str) -> None:
        table.publish(batch_df, label)
        table.keep_latest(_RETAINED_SNAPSHOTS)

    return LiveTable(
        aggregated_df,
        "complete",
        output_dir,
        table.versions,
        publish_snapshot,
        table.read,
    )


def live_level_counts(messages_df: DataFrame, output_dir: str) -> LiveTable:
    """Maintain counts of plain-text log messages per level."""
    return _live_snapshot_table(count_by_level(messages_df), output_dir)


def live_upload_statistics(upload_lines_df: DataFrame, output_dir: str) -> LiveTable:
    """Maintain each subject's result count and the count, min, max and mean of numeric scores."""
    results_df = parse_uploads(upload_lines_df).withColumn(
        "score", whole_number(F.col("score"))
    )
    stats_df = results_df.groupBy("subject").agg(
        F.count("*").alias("results"),
        F.count("score").alias("scored"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("average"),
    )
    return _live_snapshot_table(stats_df, output_dir)


def live_hourly_counts(records_df: DataFrame, output_dir: str) -> LiveTable:
    """Maintain log counts per event-time hour and level. Late records update their hour's count."""
    hour = from_epoch_hours(to_epoch_hours(F.col("logged_at"))).alias("hour_start")
    counts_df = (
        filter_valid_timestamps(records_df)
        .groupBy(hour, "level")
        .agg(F.count("*").alias("total"))
    )
    keys = ["hour_start", "level"]
    table = UpsertTable(
        records_df.sparkSession, f"{output_dir}/table", counts_df.schema, keys
    )
    return LiveTable(
        counts_df, "update", output_dir, table.versions, table.upsert, table.read
    )


def live_visit_totals(
    visits_df: DataFrame, users_df: DataFrame, output_dir: str
) -> LiveTable:
    """Maintain each visitor's name, report count, total visits and latest report time.

    ``users_df`` is a static DataFrame.
    """
    schema = build_schema(
        user_id=LONG, name=TEXT, reports=LONG, total_visits=LONG, last_counted_at=TIME
    )
    table = UpsertTable(
        visits_df.sparkSession, f"{output_dir}/table", schema, ["user_id"]
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        updates = materialize_with_stats(batch_df)
        names_df = get_display_names(prefilter_by_keys(users_df, updates, ["user_id"]))
        table.upsert(
            updates.rows.join(names_df, "user_id", "left").fillna(DEFAULT_NAME, "name"),
            label,
        )

    return LiveTable(
        aggregate_visits(visits_df),
        "update",
        output_dir,
        table.versions,
        upsert_batch,
        table.read,
    )


def live_top_keywords(
    lines_df: DataFrame, stop_words_df: DataFrame, output_dir: str, limit: int
) -> LiveTable:
    """Maintain the ``limit`` most frequent keywords. ``stop_words_df`` is a static DataFrame.

    Counts only increase, so a word can enter the ranking only in a batch that updates its count.
    Each micro-batch therefore ranks only the updated words together with the previous ranking.
    """
    schema = build_schema(position=INT, word=TEXT, total=LONG)
    table = SnapshotTable(lines_df.sparkSession, f"{output_dir}/table", schema)

    def publish_ranking(batch_df: DataFrame, label: str) -> None:
        candidates_df = get_top_words(keywords(batch_df, stop_words_df), limit).union(
            table.read()
        )
        latest_counts_df = candidates_df.groupBy("word").agg(
            F.max("total").alias("total")
        )
        table.publish(get_top_words(latest_counts_df, limit), label)
        table.keep_latest(_RETAINED_SNAPSHOTS)

    def read_ranking() -> DataFrame:
        return table.read().orderBy("position")

    return LiveTable(
        count_words(lines_df),
        "update",
        output_dir,
        table.versions,
        publish_ranking,
        read_ranking,
    )
