"""Parse CSV uploads of new and corrected results and upsert them into the current results table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators.joins import prefilter_by_keys
from lectern.operators.skew import find_hot_keys, isin_null_safe
from lectern.plans.lineage import checkpoint, prevent_pushdown
from lectern.plans.sizes import Measured, materialize_with_stats
from lectern.sources.raw_files import CSV_DIALECT
from lectern.sources.schemas import INT, LONG, TEXT, build_schema
from lectern.sources.stored import SnapshotTable, UpsertTable

KEY_COLUMNS = ("student_id", "subject", "year")
FIELDS = (*KEY_COLUMNS, "score", "grade")
UPLOAD_SCHEMA = build_schema(**dict.fromkeys(FIELDS, TEXT))

_HEADER_LINE = 1
# Maximum number of student IDs to push down to the table scan for data skipping.
_MAX_PUSHDOWN_STUDENTS = 1000
# The CSV parser fails above this field count, so lines that could exceed it are truncated first.
_PARSER_MAX_FIELDS = 20_480
_LEADING_FIELDS_PATTERN = rf'\A(?:(?:"[^"]*+")*+[^,]*+(?:,|\z)){{{len(FIELDS)}}}'


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its five string fields, skipping each file's header and blank lines.

    Empty and missing fields are null, extra fields are dropped, and nothing is trimmed. When
    ``line_no`` is null, as in a stream of raw files, the header is detected by its content.
    """
    is_header = F.coalesce(
        F.col("line_no") == _HEADER_LINE, F.col("line") == ",".join(FIELDS)
    )
    records_df = lines.filter(~is_header & (F.trim("line") != ""))
    truncated_line = F.regexp_extract("line", _LEADING_FIELDS_PATTERN, 0)
    may_overflow = F.octet_length("line") >= _PARSER_MAX_FIELDS
    line = F.when(may_overflow, truncated_line).otherwise(F.col("line"))
    fields = prevent_pushdown(F.from_csv(line, UPLOAD_SCHEMA.toDDL(), CSV_DIALECT))
    return records_df.withColumn("fields", fields).select(
        *lines.drop("line").columns, "fields.*"
    )


def has_key() -> Column:
    """Check that all key columns (student, subject and year) are non-null."""
    has_student, has_subject, has_year = (
        F.col(column).isNotNull() for column in KEY_COLUMNS
    )
    return has_student & has_subject & has_year


def _get_latest_records(df: DataFrame) -> DataFrame:
    """Deduplicate by key, keeping the record with the highest ``number``."""
    latest = F.max(F.struct("number", "score", "grade")).alias("latest")
    return df.groupBy(*KEY_COLUMNS).agg(latest).select(*KEY_COLUMNS, "latest.*")


def _repartition_by_key_range(df: DataFrame) -> DataFrame:
    """Cast the keys to strings and range-partition, so grouping and sorting share one shuffle.

    This shuffle has no map-side aggregation, so hot keys are first reduced to their latest record.
    """
    key_hash = F.xxhash64(*KEY_COLUMNS)
    if hot_keys := find_hot_keys(df, key_hash):
        is_hot = isin_null_safe(key_hash, hot_keys)
        df = df.filter(~is_hot).unionByName(_get_latest_records(df.filter(is_hot)))
    string_keys = {column: F.col(column).cast(TEXT) for column in KEY_COLUMNS}
    return df.repartitionByRange(*string_keys.values()).withColumns(string_keys)


class CurrentResults:
    """The latest score and grade per student, subject and year, stored at ``<path>/current``.

    Each row tracks its source upload line, and only a later line replaces it. Merges are
    therefore idempotent and order-independent. Rows with a null key column go to
    ``<path>/rejected_results`` and ``<path>/rejected_uploads``. A merge looks up only the
    uploaded keys and writes only the rows that change.
    """

    def __init__(self, spark: SparkSession, path: str):
        column_types = {"file_id": LONG, "line_no": INT, **dict.fromkeys(FIELDS, TEXT)}
        self._current = UpsertTable(
            spark,
            f"{path}/current",
            build_schema(**column_types, status=TEXT),
            KEY_COLUMNS,
        )
        self.rejected_results = SnapshotTable(spark, f"{path}/rejected_results")
        self.rejected_uploads = UpsertTable(
            spark,
            f"{path}/rejected_uploads",
            build_schema(**column_types),
            keys=list(column_types),
        )

    def exists(self) -> bool:
        """Return whether the table has been loaded."""
        return self._current.current() is not None

    def load(self, results: DataFrame) -> None:
        """Overwrite the table from the exam file, keeping the highest ``result_id`` per key."""
        self.rejected_results.publish(results.filter(~has_key()))
        numeric_id = F.col("result_id").try_cast(LONG).alias("number")
        valid_df = results.filter(has_key()).select(
            *KEY_COLUMNS, numeric_id, "score", "grade"
        )
        latest_df = _get_latest_records(_repartition_by_key_range(valid_df)).select(
            *FIELDS,
            F.lit(None).cast(LONG).alias("file_id"),
            F.lit(None).cast(INT).alias("line_no"),
            F.lit("kept").alias("status"),
        )
        self._current.replace(latest_df)

    def merge(self, upload_lines: DataFrame) -> None:
        """Upsert uploads, keeping the latest record per key by ``file_id``, then ``line_no``."""
        uploads_df = checkpoint(parse_uploads(upload_lines))
        self.rejected_uploads.upsert(
            uploads_df.filter(~has_key()).distinct(), "rejected"
        )

        versioned_record = F.struct("file_id", "line_no", "score", "grade")
        latest = materialize_with_stats(
            uploads_df.filter(has_key())
            .groupBy(*KEY_COLUMNS)
            .agg(F.max(versioned_record).alias("upload"))
        )
        in_exam_file = F.col("status").isin("kept", "updated")
        status = F.when(in_exam_file, "updated").otherwise("inserted")
        changes_df = (
            latest.rows.join(self.stored_for(latest), list(KEY_COLUMNS), "left")
            .filter(F.col("upload") > versioned_record)
            .select(*KEY_COLUMNS, "upload.*", status.alias("status"))
        )
        self._current.upsert(changes_df, "merged")

    def stored_for(self, keys: Measured) -> DataFrame:
        """Return a superset of the stored rows for ``keys``, with few extras for small key sets."""
        stored_df = self._current.read()
        student_rows = (
            keys.rows.select("student_id").distinct().take(_MAX_PUSHDOWN_STUDENTS + 1)
        )
        if len(student_rows) <= _MAX_PUSHDOWN_STUDENTS:
            stored_df = stored_df.filter(
                F.col("student_id").isin([row.student_id for row in student_rows])
            )
        return prefilter_by_keys(stored_df, keys, KEY_COLUMNS)

    def read(self) -> DataFrame:
        """Read the current results with merge ``status``: ``kept``, ``updated`` or ``inserted``."""
        return self._current.read().select(*FIELDS, "status")
