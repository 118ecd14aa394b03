"""Scoped overrides of Spark session settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply settings within a ``with`` block, then restore the previous values.

    The overrides are visible to other threads that share the session, so use this only for
    settings that affect the query plan, never for those that change results.
    """
    previous = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_isolated_session(
    spark: SparkSession, values: Mapping[str, str]
) -> SparkSession:
    """Create a session with the same context and settings, and apply ``values`` to it alone."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **values}.items():
        # Application-level settings cannot be set per session, and both sessions share them.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session
