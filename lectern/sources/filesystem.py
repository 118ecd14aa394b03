"""Thin wrappers around the Hadoop FileSystem API that work with any URI Spark can read."""

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the existing paths that match a Hadoop glob pattern. A plain path matches itself."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether the path is a single file rather than a directory or a glob pattern."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fails if the path already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.create(hadoop_path, False).close()


class ManagedDirectory:
    """A directory created by this run. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._hadoop_path = _resolve(spark, path)
        if self._file_system.exists(self._hadoop_path):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the Spark application ends."""
        self._file_system.deleteOnExit(self._hadoop_path)
