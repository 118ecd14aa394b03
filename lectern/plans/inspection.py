"""Inspect the query plan of a DataFrame."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_explain_string(rows: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``rows.explain(mode)``, which omits steps before a checkpoint."""
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain(mode)
    return buffer.getvalue()
