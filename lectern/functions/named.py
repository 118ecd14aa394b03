"""Named SQL functions, callable from both Spark SQL and the DataFrame API."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def register_sql_function(
    spark: SparkSession, name: str, parameters: str, return_type: str, body: str
) -> Callable[..., Column]:
    """Register ``name(parameters)`` for the session and return a callable for use on columns.

    ``body`` is a SQL expression. Spark inlines it into each query, so unlike a Python UDF it
    adds no per-row overhead and does not block predicate pushdown.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {return_type} RETURN {body}"
    )
    return partial(F.call_function, name)
