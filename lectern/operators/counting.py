"""Exact distinct counts and membership tests on ids, using bitmaps to reduce shuffle size.

Each bucket of 64 consecutive ids is encoded as one 64-bit bitmap. Sequential ids compress up to
64-fold before the shuffle, and sparse ids cost no more than a plain ``distinct``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.plans.sizes import materialize_with_stats

_BITMAP_POSITION_BITS = 6


def count_ids_by_bucket(
    rows: DataFrame, keys: Sequence[Column | str], id_column: str, *aggregates: Column
) -> DataFrame:
    """Compute the distinct id count (``ids``) and ``aggregates`` per key and bitmap bucket.

    Summing ``ids`` over a key gives its exact distinct count.
    """
    id_count = F.bit_count(F.bit_or(_bit_mask(id_column))).alias("ids")
    return (
        rows.groupBy(*keys, _bitmap_bucket(id_column))
        .agg(id_count, *aggregates)
        .drop("_run")
    )


def exclude_ids(rows: DataFrame, excluded_ids: DataFrame, id_column: str) -> DataFrame:
    """Return the rows whose id is not in ``excluded_ids``, as in a left anti join."""
    bitmaps = excluded_ids.groupBy(_bitmap_bucket(id_column)).agg(
        F.bit_or(_bit_mask(id_column)).alias("_mask")
    )
    return (
        rows.select("*", _bitmap_bucket(id_column))
        .join(materialize_with_stats(bitmaps).hinted(), "_run", "left")
        .filter(F.zeroifnull(_bit_mask(id_column).bitwiseAND(F.col("_mask"))) == 0)
        .select(*rows.columns)
    )


def _bitmap_bucket(id_column: str) -> Column:
    return F.shiftright(id_column, _BITMAP_POSITION_BITS).alias("_run")


def _bit_mask(id_column: str) -> Column:
    return F.expr(f"shiftleft(1L, int(`{id_column}` & {2**_BITMAP_POSITION_BITS - 1}))")
