"""Tests that table writes are atomic and cleanup deletes only data written by the current run."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lectern.sources.filesystem import ManagedDirectory
from lectern.sources.schemas import INT, TEXT, build_schema
from lectern.sources.stored import (
    PartitionedTable,
    SnapshotTable,
    TableSet,
    UpsertTable,
)
from tests.support import assert_rows_equal, create_df

SCHEMA = build_schema(key=TEXT, n=INT)


def create_keyed_df(spark, *rows):
    return create_df(spark, SCHEMA.toDDL(), rows)


def list_entry_names(path):
    return sorted(entry.name for entry in path.iterdir())


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.publish(create_keyed_df(spark, ("a", 1)))
    with pytest.raises(Exception, match="stopped midway"):
        table.publish(
            spark.range(2).select(F.raise_error("stopped midway").cast("int")), "second"
        )
    assert not table.versions.has("second")
    assert_rows_equal(table.read(), [("a", 1)])
    table.publish(create_keyed_df(spark, ("b", 2)), "second")
    assert_rows_equal(SnapshotTable(spark, str(tmp_path)).read(), [("b", 2)])


def test_reading_unwritten_table_requires_schema(spark, tmp_path):
    assert_rows_equal(SnapshotTable(spark, str(tmp_path), SCHEMA).read(), [])
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, str(tmp_path)).read()


def test_retention_deletes_only_versions_from_current_run(spark, tmp_path):
    (tmp_path / "various.txt").write_text("not part of the table")
    SnapshotTable(spark, str(tmp_path)).publish(create_keyed_df(spark), "earlier")
    table = SnapshotTable(spark, str(tmp_path))
    for label in ("a", "b"):
        table.publish(create_keyed_df(spark), label)
    table.keep_latest(1)
    assert list_entry_names(tmp_path) == ["v000001-earlier", "v000003-b", "various.txt"]


def test_managed_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedDirectory(spark, str(tmp_path))


def test_publish_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        SnapshotTable(spark, str(tmp_path)).publish(create_keyed_df(spark), "x/../../y")


def test_read_filters_by_partition_and_ignores_uncommitted_appends(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), build_schema(key=TEXT), partition="n"
    )
    table.append(create_keyed_df(spark, ("a", 1), ("b", 2)), [1, 2], "first")
    create_keyed_df(spark, ("lost", 1)).write.parquet(
        str(tmp_path / "v000002-stopped/n=1/tier=0")
    )
    table.append(create_keyed_df(spark, ("c", 1), ("d", 3)), [1, 3], "second")
    assert_rows_equal(table.read(), [("a",), ("b",), ("c",), ("d",)])
    assert_rows_equal(table.read([1, 9]), [("a",), ("c",)])
    assert_rows_equal(table.read([]), [])
    table.replace(create_keyed_df(spark, ("e", 1), ("f", -4)), [1, -4], "third")
    assert_rows_equal(table.read(), [("b",), ("d",), ("e",), ("f",)])


def test_repeated_appends_are_compacted(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), build_schema(key=TEXT), "n", fan_in=2
    )
    table.append(create_keyed_df(spark, ("old", 0)), [0], "old")
    for batch_id in range(1, 18):
        table.append(
            create_keyed_df(spark, (str(batch_id), 1)), [1], f"write-{batch_id}"
        )
        assert len(table.read([1]).inputFiles()) == batch_id.bit_count()
    assert_rows_equal(
        table.read(), [("old",), *[(str(batch_id),) for batch_id in range(1, 18)]]
    )
    assert len(list_entry_names(tmp_path)) == 5
    assert table.prune() == [] and len(list_entry_names(tmp_path)) == 3


def test_prune_reports_versions_from_other_runs_without_deleting_them(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).publish(create_keyed_df(spark), "earlier")
    table = SnapshotTable(spark, str(tmp_path))
    table.publish(create_keyed_df(spark))
    assert [version.label for version in table.prune()] == ["earlier"]
    assert len(list_entry_names(tmp_path)) == 2


def test_table_set_commits_atomically(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    failing_col = F.raise_error("stopped").cast("int")
    tables.publish(good=create_keyed_df(spark, ("a", 1)), bad=create_keyed_df(spark))
    with pytest.raises(Exception, match="stopped"):
        tables.publish(
            good=create_keyed_df(spark, ("b", 2)),
            bad=spark.range(1).select(failing_col),
        )
    assert_rows_equal(tables.read("good"), [("a", 1)])


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    batches = [
        ({"a": 1, "b": 1, None: 1}, []),
        ({None: 2, "c": 2}, ["a"]),
        ({"b": 3}, ["b", "unknown"]),
        ({"a": None}, [None]),
        ({}, []),
        ({"d": 6}, ["c"]),
    ]
    expected = {}
    for batch_id, (upserts, deleted_keys) in enumerate(batches):
        deletes_df = create_keyed_df(spark, *[(key, 0) for key in deleted_keys])
        table.upsert(
            create_keyed_df(spark, *upserts.items()), f"write-{batch_id}", deletes_df
        )
        expected = {
            key: n for key, n in expected.items() if key not in deleted_keys
        } | upserts
        assert_rows_equal(table.read(), expected.items())
    assert not list(Path(tmp_path).glob("*-write-0"))
