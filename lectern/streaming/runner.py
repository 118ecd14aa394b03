"""File stream sources and exactly-once micro-batch writes to stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lectern.plans.settings import settings
from lectern.sources import filesystem
from lectern.sources.inputs import InputSource, Inputs, MissingColumnError, is_parquet
from lectern.sources.raw_files import CSV_DIALECT
from lectern.sources.schemas import TABLES
from lectern.sources.stored import VersionStore

FILES_PER_BATCH = 1000

# There is no watermark, so state is never evicted and must be able to grow beyond the heap.
# Tracking the state row count would cost a lookup per write. Session settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    data: InputSource,
    table_name: str,
    *columns: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream, using its declared schema.

    Raw CSV files must contain all of the table's columns in the declared order. Raw text files
    provide only the line text, without line numbers.
    """
    inputs, spec = Inputs.of(data), TABLES[table_name]
    path = inputs.locate(spark, table_name)
    # The file source requires a directory or a glob, so pass a single file as a glob.
    parent_dir, _, file_name = path.rpartition("/")
    source = (
        f"{parent_dir or '.'}/{{{file_name}}}"
        if filesystem.is_file(spark, path)
        else path
    )
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if is_parquet(path):
        stream_df = reader.schema(spec.schema).parquet(source)
    elif spec.line_column:
        lines_df = reader.text(source).withColumnRenamed("value", spec.line_column)
        stream_df = spec.with_optional(lines_df)
    else:
        reader = reader.options(
            header=True, multiLine=inputs.multiline_csv, **CSV_DIALECT
        )
        stream_df = reader.csv(source, spec.schema, enforceSchema=False)
    required_columns = list(columns) or spec.schema.names
    missing = [column for column in required_columns if column not in stream_df.columns]
    if missing:
        raise MissingColumnError(
            f"The stream {table_name} at {path} lacks: {', '.join(missing)}."
        )
    return stream_df.select(*required_columns)


@dataclass(frozen=True)
class LiveTable:
    """A stream and the stored table it maintains.

    ``apply`` receives each micro-batch of ``updates`` and a label, and must commit its write to
    ``versions`` under that label. Spark replays a batch if the query stopped before the batch was
    checkpointed as complete; the label makes that replay idempotent. ``read`` returns the table's
    current rows at any time. Progress is stored in ``<folder>/checkpoint``.
    """

    updates: DataFrame
    output_mode: str
    folder: str
    versions: VersionStore
    apply: Callable[[DataFrame, str], object]
    read: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.updates.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._apply_once)
            .trigger(**trigger)
        )
        spark = self.updates.sparkSession
        state_conf = {
            key: spark.conf.get(key, value) for key, value in _STATE_DEFAULTS.items()
        }
        with settings(spark, state_conf):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all files that have arrived since the last run and return the table."""
        self.start().awaitTermination()
        return self.read()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if self.versions.has(label):
            # Already committed, but the batch must still be evaluated to advance the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.apply(batch_df, label)
