"""Input table schemas and row-level schema validation."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT, TIME = StringType(), TimestampNTZType()


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """The schema and raw file format of an input table.

    Raw files are plain text if ``line_column`` names the column that holds each line, and CSV
    with a header otherwise. ``place_column`` is the row number in file order; like ``file_id``
    and ``line_no``, it is derived when missing from the raw files. ``optional`` columns are null
    when they can be neither read nor derived.
    """

    schema: StructType
    line_column: str | None = None
    place_column: str | None = None
    optional: tuple[str, ...] = ()

    def with_optional(self, df: DataFrame) -> DataFrame:
        """Add any missing optional columns as typed nulls."""
        missing = [
            self.schema[name] for name in self.optional if name not in df.columns
        ]
        return df.withColumns(
            {field.name: F.lit(None).cast(field.dataType) for field in missing}
        )


TABLES = {
    "subtitle_lines": TableSpec(
        build_schema(file_id=LONG, line_no=INT, course_id=LONG, line=TEXT),
        line_column="line",
        optional=("course_id",),
    ),
    "boring_words": TableSpec(build_schema(word=TEXT), line_column="word"),
    "documents": TableSpec(
        build_schema(doc_id=LONG, source=TEXT, text=TEXT), place_column="doc_id"
    ),
    "log_records": TableSpec(
        build_schema(
            record_id=LONG, source=TEXT, level=TEXT, datetime=TEXT, received_at=TIME
        ),
        place_column="record_id",
    ),
    "log_messages": TableSpec(
        build_schema(message_id=LONG, message=TEXT),
        line_column="message",
        place_column="message_id",
    ),
    "exam_results": TableSpec(
        build_schema(
            result_id=LONG,
            student_id=LONG,
            subject=TEXT,
            year=TEXT,
            score=TEXT,
            grade=TEXT,
        ),
        place_column="result_id",
    ),
    "exam_uploads": TableSpec(
        build_schema(file_id=LONG, line_no=INT, line=TEXT),
        line_column="line",
        optional=("line_no",),
    ),
    "site_users": TableSpec(build_schema(user_id=LONG, name=TEXT)),
    "site_visits": TableSpec(build_schema(user_id=LONG, visits=INT, counted_at=TIME)),
    "measurements": TableSpec(
        build_schema(measurement_id=LONG, value=DOUBLE), place_column="measurement_id"
    ),
}


def validate_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast rows to ``schema`` and flag invalid ones in a ``broken`` column.

    A row is invalid if it has a value that cannot be cast or a null in a non-nullable column.
    """
    cast_columns = {
        field.name: F.col(field.name).try_cast(field.dataType) for field in schema
    }
    violations = [
        cast_columns[field.name].isNull()
        & (F.col(field.name).isNotNull() | F.lit(not field.nullable))
        for field in schema
    ]
    return rows.select(*cast_columns.values(), reduce(or_, violations).alias("broken"))
