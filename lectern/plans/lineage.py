"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.sources.filesystem import ManagedDirectory

# With this setting, writing a table cleans up its upstream shuffle files.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset. It then gets a temporary folder that
    goes when the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = _create_managed_dir(spark, Path(tempfile.gettempdir()).as_uri()).path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that is deleted when the application ends."""
    return _create_managed_dir(spark, shared_folder(spark)).path


def _create_managed_dir(spark: SparkSession, parent: str) -> ManagedDirectory:
    folder = ManagedDirectory(spark, f"{parent}/lectern-{uuid.uuid4().hex}")
    folder.remove_at_exit()
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows for reuse, preserving their partitioning and order."""
    shared_folder(rows.sparkSession)
    # toDF assigns new expression IDs, which avoids ambiguous columns in a join with the source.
    return rows.toDF(*rows.columns).checkpoint()


def settle(rows: DataFrame) -> DataFrame:
    """:func:`checkpoint` the rows and immediately clean up their upstream shuffle files.

    Spark otherwise keeps them until the next garbage collection, so a job with several large
    shuffles would need disk space for all of them rather than just the largest.
    """
    shared_folder(rows.sparkSession)
    aliased = rows.toDF(*rows.columns)
    checkpointed = aliased.checkpoint()
    rdd = aliased._jdf.queryExecution().toRdd()
    # Spark cleans up only dependencies that have been accessed; toDebugString() visits them all.
    rdd.toDebugString()
    rdd.cleanShuffleDependencies(True)
    return checkpointed


def union_sequentially(dfs: Iterable[DataFrame]) -> DataFrame:
    """Checkpoint each DataFrame in turn and union them; only one holds shuffle files at a time."""
    return reduce(DataFrame.union, map(settle, dfs))


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write the rows to a temporary Parquet table and read them back.

    Unlike :func:`checkpoint`, this allows column pruning and gives the optimizer accurate size
    statistics, but loses the partitioning information. The result belongs to the ``reader``
    session, if one is given.
    """
    return _write_table(create_scratch_dir(rows.sparkSession), rows, reader)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize` whose tables are deleted on context exit."""
    folder = _create_managed_dir(spark, shared_folder(spark))
    try:
        yield partial(_write_table, folder.path)
    finally:
        folder.remove()


def _write_table(
    folder: str, rows: DataFrame, reader: SparkSession | None = None
) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def prevent_pushdown(expression: Column) -> Column:
    """Wrap an expression so that it is evaluated once per row, even if a later filter uses it.

    Predicate pushdown inlines the expression into every pushed filter, which doubles the cost
    of parsing. The optimizer does not push these filters through a generator.
    """
    return F.explode(F.array(expression))
