"""Shared test helpers for locating sample data, writing small tables and comparing results."""

import math
import os
import re
from collections.abc import Iterable, Sequence
from contextlib import suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from lectern.sources.schemas import TABLES

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
CLUSTER_LIKE_CONF = NO_BROADCASTS | NO_COALESCING


class DiskUsageTracker:
    """Track disk usage of shuffle files, checkpoints and temp tables created after tracking starts."""

    def __init__(self, spark: SparkSession):
        disk_manager = (
            spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
        )
        self._folders = [
            *disk_manager.localDirsString(),
            spark.conf.get("spark.checkpoint.dir"),
        ]
        self._earlier, self._peak = self._files(), 0

    def _files(self) -> set[str]:
        listings = (listing for folder in self._folders for listing in os.walk(folder))
        return {f"{parent}/{name}" for parent, _, names in listings for name in names}

    def now(self) -> int:
        """Return the current disk usage in bytes."""
        total_bytes = 0
        for path in self._files() - self._earlier:
            with suppress(FileNotFoundError):
                total_bytes += os.path.getsize(path)
        self._peak = max(self._peak, total_bytes)
        return total_bytes

    def peak(self) -> int:
        """Return the peak observed disk usage in bytes."""
        return max(self.now(), self._peak)


def sample_data_path(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from literal rows; ``schema`` is an input table name or a DDL string."""
    struct_type = (
        TABLES[schema].schema if schema in TABLES else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(_to_arrow_table(struct_type, rows), struct_type)


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write rows of an input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(TABLES[table].schema, rows), path)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write input tables to ``folder`` and return its path for use as job input."""
    for table, rows in tables.items():
        write_rows(folder / f"{table}.parquet", table, rows)
    return str(folder)


def query_duckdb(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
        return pa.table(conn.sql(sql))


def collect_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return list(zip(*(column.to_pylist() for column in rows.columns)))


def largest_task_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = [
        size for _, size in collect_tuples(rows.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def read_table_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of an input table without Spark."""
    return collect_tuples(
        pq.read_table(Path(folder, f"{table}.parquet"), columns=list(columns))
    )


def tokenize_line(line: str) -> list[str]:
    """Tokenize a subtitle line without Spark."""
    cleaned = re.sub(r"[^a-zA-Z \t-\r]", "", line).lower()
    return (
        [token for token in cleaned.split(" ") if len(token) > 3]
        if cleaned.strip()
        else []
    )


def assert_rows_equal(
    actual: DataFrame, expected: Iterable[tuple], ordered: bool = False
) -> None:
    """Assert that rows are equal, including duplicates. Floats are compared with a tolerance."""
    actual_rows = collect_tuples(actual)
    expected_rows = list(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    """Assert that the schema and rows match DuckDB, including row order if the query is sorted."""
    expected = query_duckdb(sql, folder)
    expected_dtypes = [
        (f.name, from_arrow_type(f.type, True).simpleString()) for f in expected.schema
    ]
    assert (
        actual.dtypes == expected_dtypes
    ), f"found {actual.dtypes}, wanted {expected_dtypes}"
    assert_rows_equal(
        actual, collect_tuples(expected), ordered="ORDER BY" in sql.rpartition(")")[2]
    )


def _sort_key(row: tuple) -> tuple[str, str]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), repr(
        [f"{value:.6g}" for value in row if isinstance(value, float)]
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
