"""Locate input tables and read them from Parquet or raw files with a consistent schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.text import empty_to_null
from lectern.sources import filesystem
from lectern.sources.raw_files import read_csv, read_lines, with_file_positions
from lectern.sources.schemas import TABLES, TEXT, TableSpec


class MissingInputError(FileNotFoundError):
    """Raised when an input table is not found at its configured location."""


class MissingColumnError(ValueError):
    """Raised when an input table is missing a required column."""


@dataclass(frozen=True)
class Inputs:
    """Input table locations for a job. Jobs also accept a plain path as shorthand for ``folder``.

    ``folder`` holds each table as a file or directory named ``<table>.parquet``, or in raw form as
    ``<table>.csv`` or ``<table>.txt``. ``files`` overrides the path per table; these paths are
    raw unless they end in ``.parquet``. Set ``multiline_csv`` if quoted fields contain newlines.
    """

    folder: str | None = None
    files: Mapping[str, str] = field(default_factory=dict)
    multiline_csv: bool = False

    @classmethod
    def of(cls, data: "Data") -> "Inputs":
        """Convert a directory path to ``Inputs``, or return an existing instance unchanged."""
        return data if isinstance(data, cls) else cls(folder=str(data))

    def locate(self, spark: SparkSession, table: str) -> str:
        """Return the path of a table, or raise :class:`MissingInputError` if it is not found."""
        if table in self.files:
            candidates = [str(self.files[table])]
        elif self.folder is not None:
            raw_suffix = "txt" if TABLES[table].line_column else "csv"
            candidates = [
                f"{self.folder}/{table}.{suffix}" for suffix in ("parquet", raw_suffix)
            ]
        else:
            raise MissingInputError(f"No location was given for the input {table}.")
        for path in candidates:
            if filesystem.glob(spark, path):
                return path.rstrip("/")
        raise MissingInputError(
            f"The input {table} is not at {' or '.join(candidates)}."
        )


InputSource = str | Inputs


def is_parquet(path: str) -> bool:
    """Check whether a table's path refers to Parquet rather than raw files."""
    return path.endswith(".parquet")


def read_table(
    spark: SparkSession, data: InputSource, name: str, *columns: str
) -> DataFrame:
    """Read the given columns of an input table (all by default), cast to their declared types.

    Only the requested columns must exist; :class:`MissingColumnError` lists any that are missing.
    Raw values that cannot be cast to their declared type become null.
    """
    rows = read_table_uncast(spark, data, name, *columns)
    schema = TABLES[name].schema
    return rows.select(
        *[F.col(column).try_cast(schema[column].dataType) for column in rows.columns]
    )


def read_table_uncast(
    spark: SparkSession, data: InputSource, name: str, *columns: str
) -> DataFrame:
    """Read like :func:`read_table` without casting, so raw fields are preserved as strings."""
    inputs, table = Inputs.of(data), TABLES[name]
    required_cols = list(columns) or table.schema.names
    path = inputs.locate(spark, name)
    rows = _read_files(spark, inputs, table, path)
    if not is_parquet(path):
        rows = _with_derived_columns(rows, table, required_cols)
    missing_cols = [column for column in required_cols if column not in rows.columns]
    if missing_cols:
        raise MissingColumnError(
            f"The input {name} at {path} lacks: {', '.join(missing_cols)}."
        )
    return rows.select(*required_cols)


def read_with_file_schema(
    spark: SparkSession, data: InputSource, name: str
) -> DataFrame:
    """Read an input table with the schema of its files. Raw file columns are all strings."""
    inputs = Inputs.of(data)
    return _read_files(spark, inputs, TABLES[name], inputs.locate(spark, name))


def read_with_empty_as_null(
    spark: SparkSession, data: InputSource, name: str, *columns: str
) -> DataFrame:
    """Read like :func:`read_table` with empty strings as null, so Parquet and CSV rows match."""
    rows = read_table(spark, data, name, *columns)
    # CSV already reads empty strings as null, and replacing them would block filter pushdown.
    return (
        replace_empty_with_null(rows)
        if is_parquet(Inputs.of(data).locate(spark, name))
        else rows
    )


def replace_empty_with_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    string_cols = [column.name for column in rows.schema if column.dataType == TEXT]
    return rows.withColumns(
        {column: empty_to_null(F.col(column)) for column in string_cols}
    )


def fingerprint_inputs(spark: SparkSession, data: InputSource, *names: str) -> str:
    """Return a hash that changes when any file of these tables is added, removed or rewritten."""
    paths = [Inputs.of(data).locate(spark, name) for name in names]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    digest = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return f"{(digest or 0) % 2**64:016x}"


def _read_files(
    spark: SparkSession, inputs: Inputs, table: TableSpec, path: str
) -> DataFrame:
    if is_parquet(path):
        return spark.read.parquet(path)
    if table.line_column:
        return read_lines(spark, path, table.line_column)
    return read_csv(spark, path, inputs.multiline_csv)


def _with_derived_columns(
    raw_df: DataFrame, table: TableSpec, required_cols: Sequence[str]
) -> DataFrame:
    """Add the columns that raw files may omit: requested row numbers and optional columns."""
    missing_cols = set(required_cols) - set(raw_df.columns)
    if missing_cols & {"file_id", "line_no", table.place_column}:
        raw_df = with_file_positions(raw_df).withColumnRenamed(
            "place", table.place_column or "place"
        )
    return table.with_optional(raw_df)
