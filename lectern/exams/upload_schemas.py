"""Infer the actual schema of each uploaded CSV file, regardless of the expected schema."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'
_QUOTED_PATTERN = r'(?s)\A"(.*)"\z'
_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Return the column name, value counts and inferred type per ``file_id`` and ``position``.

    A file's column count is the maximum field count of its lines. Blank lines are ignored. The type
    is the narrowest of ``empty``, ``integer``, ``decimal`` and ``text`` that fits every value.
    """
    fields = F.regexp_extract_all(F.concat("line", F.lit(",")), F.lit(_FIELD_PATTERN))
    is_header = F.col("line_no") == 1
    unquoted_field = F.nullif(F.regexp_replace("col", _QUOTED_PATTERN, "$1"), F.lit(""))
    value = F.when(~is_header, F.col("written"))
    non_null_count = F.col("filled")
    value_type = (
        F.when(non_null_count == 0, "empty")
        .when(F.col("numbers") < non_null_count, "text")
        .when(F.col("has_point"), "decimal")
        .otherwise("integer")
    )
    return (
        lines.filter(F.trim("line") != "")
        .select("file_id", "line_no", F.posexplode(fields))
        .withColumn("written", unquoted_field)
        .groupBy("file_id", (F.col("pos") + 1).alias("position"))
        .agg(
            F.max(F.when(is_header, F.col("written"))).alias("column_name"),
            F.count_if(~is_header).alias("reaching"),
            F.count(value).alias("filled"),
            F.count_if(value.rlike(_NUMBER_PATTERN)).alias("numbers"),
            F.bool_or(value.contains(".")).alias("has_point"),
        )
        .select(
            "file_id",
            "position",
            "column_name",
            # Every record has a first field, so the maximum is the file's record count.
            F.max("reaching").over(Window.partitionBy("file_id")).alias("records"),
            "filled",
            "numbers",
            value_type.alias("value_type"),
        )
    )
