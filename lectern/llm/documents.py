"""Document keys and the data contract shared by every operator in this package.

* A document is identified by its ``doc_id`` and ``text``. Rows that match on both are the same
  document: neither sorts before the other, and each gets the document's result.
* Documents are ordered by ``doc_id``, nulls last. Different texts with the same id are different
  documents, ordered by text hash so that results do not depend on row order.
* Null text is treated as empty, and long texts are never truncated.
* Invalid UTF-8 bytes are treated as U+FFFD wherever text is decoded into characters.
* Other columns are never read, whatever their names. Operators that return documents pass them
  through unchanged, and operators that return analysis results drop them.
* Empty input produces an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.plans.lineage import settle
from lectern.plans.sizes import materialize_with_stats

KEY_COLUMNS = ["rank", "variant"]
KEY_SCHEMA = "rank long, variant long"

_MAX_RANK = 2**63 - 1


def build_key_columns(row_id: Column, content: Column) -> list[Column]:
    """Build the non-null ``KEY_COLUMNS`` expressions that identify and order rows."""
    rank = F.coalesce(row_id.cast("long"), F.lit(_MAX_RANK))
    return [rank.alias("rank"), F.xxhash64(content).alias("variant")]


def rank_to_id(rank: Column) -> Column:
    """Convert a rank back to the original, possibly null, id."""
    return F.nullif(rank, F.lit(_MAX_RANK))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``KEY_COLUMNS``, ``doc_id``, ``text`` and a ``rest`` struct of non-text columns."""
    renamed = docs.toDF(*[f"c{index}" for index in range(len(docs.columns))])
    id_col, text_col = (f"c{docs.columns.index(name)}" for name in ("doc_id", "text"))
    return renamed.select(
        *build_key_columns(F.col(id_col), F.col(text_col).cast("string")),
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).cast("string").alias("text"),
        F.struct(*[name for name in renamed.columns if name != text_col]).alias("rest"),
    )


def to_valid_utf8_rows(docs: DataFrame) -> DataFrame:
    """Return ``KEY_COLUMNS``, ``doc_id`` and ``text``, replacing invalid UTF-8 with U+FFFD."""
    return to_keyed_rows(docs).select(
        *KEY_COLUMNS, "doc_id", F.make_valid_utf8("text").alias("text")
    )


def restore_columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` on :func:`to_keyed_rows` output, keeping the current text."""
    column_names = docs.columns
    source_columns = [
        "text" if name == "text" else f"rest.c{index}"
        for index, name in enumerate(column_names)
    ]
    return rows.select(*source_columns).toDF(*column_names)


def join_document_results(
    rows: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Eagerly materialize ``results`` (one row per document) and join them to the keyed rows.

    Small results are broadcast to avoid shuffling the texts. Only a heavily duplicated row can
    create a hot key here. That skew is left to adaptive query execution, because detecting it up
    front would require another scan of all texts.
    """
    return rows.join(materialize_with_stats(results, settle).hinted(), KEY_COLUMNS, how)
