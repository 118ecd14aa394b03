"""Streaming deduplication of log records, regardless of how late the collector redelivers them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.logs.records import with_logged_at
from lectern.sources.schemas import LONG, TEXT, TIME, build_schema
from lectern.sources.stored import PartitionedTable
from lectern.streaming.runner import LiveTable

RECORD_SCHEMA = build_schema(
    record_id=LONG, source=TEXT, level=TEXT, logged_at=TIME, received_at=TIME
)

_PARTITION_COLUMN = "received_month"


def live_deduplicated_records(records_df: DataFrame, output_dir: str) -> LiveTable:
    """Maintain a typed table with one row per ``record_id``, partitioned by month first received.

    Records are deduplicated against the table itself, which avoids unbounded streaming state.
    A redelivery carries the original ``received_at``, so each micro-batch is checked only against
    stored IDs in its own month partitions and ID range. Each partition is compacted as batches
    accumulate.
    """
    table = PartitionedTable(
        records_df.sparkSession, f"{output_dir}/table", RECORD_SCHEMA, _PARTITION_COLUMN
    )
    month = F.coalesce(F.year("received_at") * 100 + F.month("received_at"), F.lit(0))

    def append_new_records(batch_df: DataFrame, label: str) -> None:
        incoming_df = (
            with_logged_at(batch_df)
            .select(*RECORD_SCHEMA.names, _PARTITION_COLUMN)
            .distinct()
        )
        months, min_id, max_id = batch_df.agg(
            F.collect_set(_PARTITION_COLUMN), F.min("record_id"), F.max("record_id")
        ).first()
        existing_df = table.read(months).filter(
            F.col("record_id").between(min_id, max_id)
        )
        table.append(
            incoming_df.join(existing_df, "record_id", "left_anti"), months, label
        )

    updates_df = records_df.withColumn(_PARTITION_COLUMN, month)
    return LiveTable(
        updates_df, "append", output_dir, table.versions, append_new_records, table.read
    )
