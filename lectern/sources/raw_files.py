"""Readers and writers for plain text files and CSV files with a header."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.operators.joins import lookup_join
from lectern.operators.ranking import with_running_totals
from lectern.plans.lineage import materialize

# RFC 4180 quoting: a quote inside a quoted field is doubled, and a backslash is a literal.
CSV_DIALECT = {"quote": '"', "escape": '"'}


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Read text files as one row per line, including any ``name=value`` partition columns."""
    return spark.read.text(path).withColumnRenamed("value", column)


def read_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read CSV files with a header, treating all columns as strings.

    Empty and missing fields are null, extra fields and blank lines are dropped, and mismatched
    headers across files fail the job. ``multiline`` allows line breaks inside quoted fields,
    but makes files unsplittable (one task per file).
    """
    reader = spark.read.options(header=True, multiLine=multiline, **CSV_DIALECT)
    return reader.csv(path, enforceSchema=False)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a new CSV directory readable by :func:`read_csv`, without trimming whitespace."""
    rows.write.options(
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        **CSV_DIALECT,
    ).csv(path)


def with_file_positions(raw_df: DataFrame) -> DataFrame:
    """Add ``file_id``, ``line_no`` and ``place`` to a DataFrame read directly from files.

    Files are numbered from 1 by path and rows from 1 within their file; ``place`` is the global
    row number. Large files stay split across tasks: only per-split row counts are shuffled.
    """
    split_keys = ["_path", "_offset"]
    indexed_df = materialize(
        raw_df.select(
            "*",
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_offset"),
            F.monotonically_increasing_id().alias("_serial"),
        )
    )
    file_window = Window.partitionBy("_path").orderBy("_offset")
    splits_df = (
        indexed_df.groupBy(*split_keys)
        .agg(F.count("*").alias("_rows"), F.max("_serial").alias("_last_serial"))
        .withColumn("line_no", F.sum("_rows").over(file_window))
        .withColumn("_opens_file", (F.row_number().over(file_window) == 1).cast("long"))
    )
    split_ends_df = with_running_totals(
        splits_df, split_keys, place=F.col("_rows"), file_id=F.col("_opens_file")
    )
    offset_from_end = F.col("_last_serial") - F.col("_serial")
    return lookup_join(
        indexed_df.drop("file_id", "line_no", "place"), split_ends_df, split_keys
    ).select(
        *raw_df.drop("file_id", "line_no", "place").columns,
        "file_id",
        (F.col("line_no") - offset_from_end).alias("line_no"),
        (F.col("place") - offset_from_end).alias("place"),
    )
