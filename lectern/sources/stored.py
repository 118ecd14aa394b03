"""Versioned, file-based output tables that are safe against reruns and interrupted writes.

Every write goes to a new version directory under the table path, such as ``v000003-batch-2``,
and becomes visible only once its commit marker exists. Nothing is overwritten in place, so writes
are atomic for readers. Labels let a restarted job detect which writes are already committed.
A table must have only one writer at a time.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from lectern.sources import filesystem
from lectern.sources.schemas import build_schema

_COMMIT_MARKER = "_COMMITTED"
_LABEL_PATTERN = r"[\w.-]+"
_VERSION_DIR_PATTERN = re.compile(rf".*/v(\d+)-({_LABEL_PATTERN})")


@dataclass(frozen=True, order=True)
class Version:
    """A table version, produced by a single write."""

    number: int
    label: str
    path: str


class VersionStore:
    """Manages the version directories under a table path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._own: dict[int, filesystem.ManagedDirectory] = {}

    def committed(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return self._committed_like("v*")

    def has(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return any(
            version.label == label for version in self._committed_like(f"v*-{label}")
        )

    @contextmanager
    def begin(self, label: str) -> Iterator[Version]:
        """Yield the next version and commit it when the ``with`` block exits successfully.

        Version numbers left behind by interrupted writes are skipped.
        """
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"A label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        existing = _parse_versions(filesystem.glob(self._spark, f"{self._path}/v*"))
        number = existing[-1].number + 1 if existing else 1
        directory = filesystem.ManagedDirectory(
            self._spark, f"{self._path}/v{number:06d}-{label}"
        )
        self._own[number] = directory
        yield Version(number, label, directory.path)
        filesystem.touch(self._spark, f"{directory.path}/{_COMMIT_MARKER}")

    def write(
        self,
        rows: DataFrame,
        label: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> Version:
        """Write and commit the next version."""
        with self.begin(label) as version:
            _save(rows, version.path, file_format, partition_by)
        return version

    def discard(self, versions: Collection[Version]) -> None:
        """Delete the given versions if this instance wrote them; keep those from earlier runs."""
        for version in versions:
            if version.number in self._own:
                self._own.pop(version.number).remove()

    def _committed_like(self, pattern: str) -> list[Version]:
        markers = filesystem.glob(
            self._spark, f"{self._path}/{pattern}/{_COMMIT_MARKER}"
        )
        return _parse_versions(
            [marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers]
        )


def _parse_versions(paths: Sequence[str]) -> list[Version]:
    matches = filter(None, map(_VERSION_DIR_PATTERN.fullmatch, paths))
    return sorted(Version(int(match[1]), match[2], match[0]) for match in matches)


def _save(
    rows: DataFrame, path: str, file_format: str, partition_by: Sequence[str]
) -> None:
    if partition_by:
        # Rebalance to coalesce small partitions into few files and split large ones across tasks.
        rows = rows.hint("rebalance", *partition_by)
    rows.write.save(path, file_format, "append", list(partition_by))


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


class _Table:
    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionStore(spark, path)
        self._spark = spark
        self._path = path

    def current(self) -> Version | None:
        """Return the latest version. Its directory holds plain files that other tools can read."""
        return max(self.versions.committed(), default=None)

    def superseded(self) -> list[Version]:
        """Return the versions that are no longer read, oldest first. They are safe to delete."""
        return self.versions.committed()[:-1]

    def prune(self, spare: int = 0) -> list[Version]:
        """Delete superseded versions written by this instance and return those that remain.

        Retains the latest ``spare`` for in-flight readers, as well as any from other runs.
        """
        superseded = self.superseded()
        self.versions.discard(superseded[: max(0, len(superseded) - spare)])
        return self.superseded()


class SnapshotTable(_Table):
    """A table that is fully replaced by each write.

    If ``schema`` is given, a table that was never written reads as an empty DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        file_format: str = "parquet",
    ):
        super().__init__(spark, path)
        self._schema = schema
        self._format = file_format

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        current = self.current()
        if current is not None:
            return self._spark.read.load(current.path, self._format, self._schema)
        if self._schema is None:
            raise FileNotFoundError(f"Nothing has been published at {self._path}.")
        return _create_empty_df(self._spark, self._schema)

    def publish(self, rows: DataFrame, label: str = "full") -> DataFrame:
        """Commit ``rows`` as the new snapshot and return it, read back from storage."""
        version = self.versions.write(rows, label, self._format)
        return self._spark.read.load(version.path, self._format, rows.schema)

    def keep_latest(self, num_versions: int) -> None:
        """Delete versions written by this instance, except the table's latest ``num_versions``."""
        self.prune(spare=num_versions - 1)


class TableSet(_Table):
    """Named tables that are replaced together, stored as subdirectories of one version."""

    def publish(
        self, label: str = "full", partition_by: Sequence[str] = (), **tables: DataFrame
    ) -> list[DataFrame]:
        """Commit all tables atomically and return them, read back from storage.

        Each table is partitioned by whichever ``partition_by`` columns it contains.
        """
        with self.versions.begin(label) as version:
            for name, df in tables.items():
                partition_columns = [
                    column for column in partition_by if column in df.columns
                ]
                _save(df, f"{version.path}/{name}", "parquet", partition_columns)
        return [
            self.read(name, df.schema, version).select(*df.columns)
            for name, df in tables.items()
        ]

    def read(
        self,
        name: str,
        schema: StructType | None = None,
        version: Version | None = None,
    ) -> DataFrame:
        """Read a table at the given version, defaulting to the current one.

        If no version exists and ``schema`` is given, return an empty DataFrame.
        """
        if version := version or self.current():
            return self._spark.read.load(f"{version.path}/{name}", "parquet", schema)
        if schema is None:
            raise FileNotFoundError(f"Nothing has been published at {self._path}.")
        return _create_empty_df(self._spark, schema)


class _Layer(NamedTuple):
    version: Version
    tier: int
    path: str


class PartitionedTable(_Table):
    """A table partitioned by an integer column, with tiered compaction per partition.

    Each write adds a layer only to the partitions it affects. When a partition reaches ``fan_in``
    layers in a tier, they are compacted into one layer of the next tier, which supersedes all
    earlier lower-tier layers. Directories per partition and write amplification therefore grow
    logarithmically with the number of writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: str,
        fan_in: int = 8,
    ):
        super().__init__(spark, path)
        self._schema = schema
        self._partition = partition
        self._fan_in = fan_in

    def append(self, rows: DataFrame, partitions: Collection[int], label: str) -> None:
        """Append to the given partitions. ``rows`` must have the schema and partition columns."""
        target_tiers = dict.fromkeys(partitions, 0)
        for value, layers in self._layers(partitions).items():
            layer_tiers = [layer.tier for layer in layers]
            target_tiers[value] = next(
                tier for tier in count() if layer_tiers.count(tier) < self._fan_in - 1
            )
            if to_compact := [
                layer for layer in layers if layer.tier < target_tiers[value]
            ]:
                existing_df = self._rows(to_compact).withColumn(
                    self._partition, F.lit(value)
                )
                rows = rows.unionByName(existing_df)
        self._write(rows, target_tiers, label)

    def replace(self, rows: DataFrame, partitions: Collection[int], label: str) -> None:
        """Like :meth:`append`, but overwrite each partition that receives rows."""
        next_tiers = {
            value: layers[0].tier + 1
            for value, layers in self._layers(partitions).items()
        }
        self._write(rows, dict.fromkeys(partitions, 0) | next_tiers, label)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the schema columns from the given partitions, or from all partitions by default."""
        return self._rows(
            [layer for layers in self._layers(partitions).values() for layer in layers]
        )

    def superseded(self) -> list[Version]:
        """Return the versions with no active layers, excluding the latest version."""
        active = {
            layer.version for layers in self._layers(None).values() for layer in layers
        }
        return [version for version in super().superseded() if version not in active]

    def _write(
        self, rows: DataFrame, target_tiers: Mapping[int, int], label: str
    ) -> None:
        map_entries = ", ".join(
            f"{value}L, {tier}" for value, tier in target_tiers.items() if tier
        )
        tier = F.expr(f"cast(map({map_entries}) AS map<long, int>)")[
            F.col(self._partition)
        ]
        rows = rows.withColumn("tier", F.zeroifnull(tier))
        version = self.versions.write(
            rows, label, partition_by=[self._partition, "tier"]
        )
        if version.number % self._fan_in == 0:
            self.prune(spare=self._fan_in)

    def _layers(self, partitions: Collection[int] | None) -> dict[int, list[_Layer]]:
        """Return the active layers of each partition, oldest (highest tier) first."""
        partition_glob = (
            "*" if partitions is None else "{" + ",".join(map(str, partitions)) + "}"
        )
        committed = {version.path: version for version in self.versions.committed()}
        pattern = f"{self._path}/v*/{self._partition}={partition_glob}/tier=*"
        candidates = []
        for path in filesystem.glob(self._spark, pattern):
            version_dir, *segments = path.rsplit("/", 2)
            value, tier = (int(segment.partition("=")[2]) for segment in segments)
            if version_dir in committed:
                candidates.append((_Layer(committed[version_dir], tier, path), value))
        active = defaultdict(list)
        for layer, value in sorted(candidates):
            active[value] = [
                *(older for older in active[value] if older.tier >= layer.tier),
                layer,
            ]
        return active

    def _rows(self, layers: Sequence[_Layer]) -> DataFrame:
        if not layers:
            return _create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *[layer.path for layer in layers]
        )


class UpsertTable(_Table):
    """A keyed, merge-on-read table whose writes contain only the changed rows.

    Reads merge recent deltas into the last full snapshot. The table is compacted after
    ``compact_after`` writes, so write cost scales roughly with the changes, not the table size.
    Snapshots are sorted by key to enable data skipping for filters on the first key column.
    """

    _FULL_COPY = "compacted"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = 20,
    ):
        super().__init__(spark, path)
        column_types = {field.name: field.dataType for field in schema}
        self._stored_schema = build_schema(**column_types, _removed=BooleanType())
        self._keys = list(keys)
        self._compact_after = compact_after

    def upsert(
        self, rows: DataFrame, label: str, deletes_df: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``deletes_df``, then upsert ``rows``, in a single commit."""
        changes_df = rows.withColumn("_removed", F.lit(False))
        if deletes_df is not None:
            tombstones_df = deletes_df.select(
                *self._keys, F.lit(True).alias("_removed")
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.versions.write(changes_df.to(self._stored_schema), label)
        if len(self._live_versions()) > self._compact_after:
            # Retain the versions being compacted until the next compaction, for in-flight readers.
            self.prune()
            self.replace(self.read())

    def replace(self, rows: DataFrame) -> None:
        """Replace the entire table with ``rows``."""
        snapshot_df = rows.withColumn("_removed", F.lit(False)).to(self._stored_schema)
        self.versions.write(snapshot_df.sort(*self._keys), self._FULL_COPY)

    def superseded(self) -> list[Version]:
        """Return the versions older than the last full snapshot."""
        return sorted(set(self.versions.committed()) - set(self._live_versions()))

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        reader = self._spark.read.schema(self._stored_schema)
        version_dfs = [
            reader.parquet(version.path) for version in self._live_versions()
        ]
        df = (
            version_dfs[0]
            if version_dfs
            else _create_empty_df(self._spark, self._stored_schema)
        )
        if len(version_dfs) > 1:
            df = self._overlay(df, version_dfs[1:])
        return df.filter(~F.col("_removed")).drop("_removed")

    def _live_versions(self) -> list[Version]:
        versions = self.versions.committed()
        snapshot_indices = [
            i for i, version in enumerate(versions) if version.label == self._FULL_COPY
        ]
        return versions[max(snapshot_indices, default=0) :]

    def _overlay(self, base_df: DataFrame, delta_dfs: Sequence[DataFrame]) -> DataFrame:
        sequenced_dfs = [
            df.withColumn("_write", F.lit(i)) for i, df in enumerate(delta_dfs)
        ]
        changes_df = reduce(DataFrame.unionByName, sequenced_dfs)
        recency_window = Window.partitionBy(*self._keys).orderBy(
            F.desc("_write"), "_removed"
        )
        latest_df = changes_df.withColumn(
            "_age", F.row_number().over(recency_window)
        ).filter("_age = 1")
        join_condition = [
            base_df[key].eqNullSafe(changes_df[key]) for key in self._keys
        ]
        return base_df.join(changes_df, join_condition, "left_anti").unionByName(
            latest_df.select(*base_df.columns)
        )
