"""Persisted tables built from the log: typed log records and incremental monthly counts."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lectern.functions.text import empty_to_null
from lectern.functions.times import month_start
from lectern.logs.records import filter_valid_timestamps, with_logged_at
from lectern.operators.counting import count_ids_by_bucket, exclude_ids
from lectern.plans.lineage import scratch_tables
from lectern.sources.schemas import LONG, TEXT, TIME, build_schema
from lectern.sources.stored import TableSet


def load_by_month(records: DataFrame, output_path: str) -> DataFrame:
    """Publish the log as ``records`` (partitioned by month) and ``quarantine`` at ``output_path``.

    Each distinct record is written to exactly one table. Valid records get typed timestamps;
    quarantined records keep their raw values plus an ``outcome`` of ``bad_time`` or ``no_level``.
    The input is read once, both tables are committed atomically, and a rerun replaces them.
    Returns the record count and time range per outcome and month, read back from the written files.
    """
    outcome = (
        F.when(F.col("logged_at").isNull(), "bad_time")
        .when(empty_to_null(F.col("level")).isNull(), "no_level")
        .otherwise("loaded")
    )
    month = month_start(F.col("logged_at")).alias("month_start")
    is_valid = F.col("outcome") == "loaded"
    typed_columns = {
        "received_at": F.col("received_at").try_cast(TIME),
        "month_start": month,
    }
    with scratch_tables(records.sparkSession) as write_scratch:
        classified = write_scratch(
            with_logged_at(records.distinct()).withColumn("outcome", outcome)
        )
        loaded, quarantined = TableSet(records.sparkSession, output_path).publish(
            records=classified.filter(is_valid)
            .drop("datetime", "outcome")
            .withColumns(typed_columns),
            quarantine=classified.filter(~is_valid).drop("logged_at"),
            partition_by=["month_start"],
        )

    written = loaded.select(F.lit("loaded").alias("outcome"), "logged_at").union(
        with_logged_at(quarantined).select("outcome", "logged_at")
    )
    return written.groupBy("outcome", month).agg(
        F.count("*").alias("records"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    )


class MonthlyCountsTable:
    """A persisted table of record counts per level and month, updated incrementally by batch.

    Each commit stores the ``counts`` and the record ``ids`` seen so far in its batch. Earlier
    versions hold the deduplication state of earlier batches, so they must not be deleted.
    """

    # Store the month as a timestamp because Spark refuses to write dates before 1582 to Parquet.
    _SCHEMA = build_schema(
        level=TEXT,
        month_start=TIME,
        total=LONG,
        batches=ArrayType(TEXT),
        last_received_at=TIME,
    )

    def __init__(self, spark: SparkSession, path: str):
        self._tables = TableSet(spark, path)

    def merge(self, batch: DataFrame, batch_name: str) -> bool:
        """Merge the batch's new records with valid timestamps into the counts.

        The merge is idempotent: an unchanged batch is skipped, and a batch that has grown adds only
        its new records and still counts as one batch. Counts and ids are committed atomically, so
        they stay consistent after a failure. All deliveries of a record must use the same batch
        name. Returns whether anything was written.
        """
        row_count, checksum = batch.agg(
            F.count("*"), F.bit_xor(F.xxhash64("record_id"))
        ).first()
        label = f"{row_count}.{(checksum or 0) % 2**64:016x}-{batch_name}"
        if self._tables.versions.has(label):
            return False
        ids = batch.select("record_id")
        versions = self._tables.versions.committed()
        if batch_versions := [
            version
            for version in versions
            if version.label.partition("-")[2] == batch_name
        ]:
            existing_ids = self._tables.read("ids", ids.schema, batch_versions[-1])
            batch = exclude_ids(batch, existing_ids, "record_id")
            ids = existing_ids.union(batch.select("record_id"))
        self._tables.publish(label, counts=self._with_batch(batch, batch_name), ids=ids)
        return True

    def _with_batch(self, batch: DataFrame, batch_name: str) -> DataFrame:
        month = month_start(F.col("logged_at")).cast(TIME).alias("month_start")
        max_received_at = F.max("received_at").alias("received_at")
        batch_counts = (
            count_ids_by_bucket(
                filter_valid_timestamps(batch),
                ["level", month],
                "record_id",
                max_received_at,
            )
            .groupBy("level", "month_start")
            .agg(F.sum("ids"), F.lit([batch_name]), max_received_at)
        )
        return (
            self._tables.read("counts", self._SCHEMA)
            .union(batch_counts)
            .groupBy("level", "month_start")
            .agg(
                F.sum("total").alias("total"),
                F.array_distinct(F.flatten(F.collect_list("batches"))).alias("batches"),
                F.max("last_received_at").alias("last_received_at"),
            )
        )

    def read(self) -> DataFrame:
        """Return the current counts, each with its number of batches and latest arrival time."""
        return self._tables.read("counts", self._SCHEMA).withColumns(
            {
                "month_start": F.col("month_start").cast("date"),
                "batches": F.size("batches"),
            }
        )


def iter_yearly_batches(records: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield one named batch per calendar year of ``received_at``, oldest first.

    Filters on timestamps without a time zone are not pushed down to Parquet, so each batch also
    filters on its record id range. Ids increase with arrival time, which lets the scan skip the
    row groups of other years.
    """
    received_year = F.zeroifnull(F.year("received_at"))
    id_ranges = records.groupBy(received_year).agg(
        F.min("record_id"), F.max("record_id")
    )
    for year, min_id, max_id in sorted(id_ranges.collect()):
        in_batch = (received_year == year) & F.col("record_id").between(min_id, max_id)
        yield f"received-{year}", records.filter(in_batch)
