"""Tests for checkpointing to shared storage, size statistics and session cleanup."""

import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from lectern.operators.joins import lookup_join
from lectern.plans import lineage, sizes
from lectern.plans.settings import settings
from tests.support import assert_rows_equal, create_df, collect_tuples


def fake_cluster_session(conf):
    """Return a stub cluster session. Its master URL and directories do not exist."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="spark://cluster.invalid:7077",
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert lineage.shared_folder(session) == "hdfs:///shared"
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared"


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        lineage.shared_folder(fake_cluster_session({}))


@pytest.mark.parametrize(
    "keep", [lineage.checkpoint, lineage.settle, lineage.materialize]
)
def test_materialized_rows_do_not_depend_on_source_or_executor_cache(
    spark, tmp_path, keep
):
    source = tmp_path / "lines.txt"
    source.write_text("before\n")
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    materialized_df = keep(spark.read.text(str(source)))
    source.write_text("after!\n")
    assert collect_tuples(materialized_df) == [("before",)]
    assert set(get_cached_rdds()) <= cached_before


def test_materialize_with_stats_returns_count_size_and_aggregates(spark):
    rows = [(1, "é" * 500), (5, None)]
    result = sizes.materialize_with_stats(
        create_df(spark, "n int, text string", rows), largest=F.max("n")
    )
    assert (result.count, result.totals) == (2, {"largest": 5})
    assert 1000 < result.size < 1100
    assert_rows_equal(result.rows, rows)
    for threshold, is_small in (("2k", True), ("1000b", False), ("-1", False)):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert result.is_small == is_small


def test_settings_are_restored_after_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.minPartitionNum": "3",
    }
    with pytest.raises(ZeroDivisionError), settings(spark, overrides):
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_settle_cleans_up_upstream_shuffle_files(spark):
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return set(disk_block_manager.getAllBlocks().mkString(" ").split())

    files_before = list_shuffle_files()
    counts_df = (
        spark.range(100).groupBy(F.col("id") % 10).count().groupBy("count").count()
    )
    assert collect_tuples(lineage.settle(counts_df.toDF("size", "groups"))) == [
        (10, 10)
    ]
    assert list_shuffle_files() <= files_before


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with lineage.scratch_tables(spark) as write_table:
        file = Path(urlparse(write_table(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()


def test_mllib_models_work_after_lookup_join(spark):
    df = create_df(spark, "key int, label double", [(0, 0.0), (1, 1.0)])
    joined_df = lookup_join(df, df.selectExpr("key", "array(label) AS values"), ["key"])
    training_df = joined_df.withColumn("features", array_to_vector(F.col("values")))
    predictions_df = (
        LogisticRegression(maxIter=5).fit(training_df).transform(training_df)
    )
    assert_rows_equal(
        predictions_df.select("label", "prediction"), [(0.0, 0.0), (1.0, 1.0)]
    )


def test_local_checkpoint_dir_is_deleted_on_exit(tmp_path):
    script = """
from lectern.plans.lineage import checkpoint, shared_folder
from lectern.session import open_session
spark = open_session({"spark.master": "local[1]"})
checkpoint(spark.range(3))
print(shared_folder(spark))
"""
    environment = os.environ | dict.fromkeys(
        ["TMPDIR", "SPARK_CONF_DIR"], str(tmp_path)
    )
    environment["PYTHONPATH"] = os.pathsep.join(sys.path)
    # The JVM inherits the stdout pipe, so reading to EOF also waits for the JVM to exit.
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], env=environment, timeout=300
    )
    assert f"{tmp_path}/lectern-" in stdout.decode() and not list(
        tmp_path.glob("lectern-*")
    )
