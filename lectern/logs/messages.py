"""Reports on plain-text log messages such as ``INFO: Monday 8 March 0917 cache warmed``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.text import empty_to_null, split_at_spaces
from lectern.functions.times import MONTH_NAMES, WEEKDAY_NAMES
from lectern.operators.ranking import get_top_n_per_group
from lectern.plans.lineage import prevent_pushdown

# Level, weekday, day, month and HHmm time, followed by a space or the end of the message.
_HEADER_PATTERN = (
    rf"\A[A-Z]+: (?:{'|'.join(WEEKDAY_NAMES)}) [0-9]{{1,2}} (?:{'|'.join(MONTH_NAMES)}) "
    r"(?:[01][0-9]|2[0-3])[0-5][0-9](?= |\z)"
)


def _extract_level(message: Column) -> Column:
    return F.substring_index(message, ":", 1).alias("level")


def _with_header(messages: DataFrame) -> DataFrame:
    """Extract the message header into ``heading``, which is null for malformed messages."""
    header_match = F.regexp_extract("message", _HEADER_PATTERN, 0)
    with_match = messages.withColumn("heading", prevent_pushdown(header_match))
    return with_match.withColumn("heading", empty_to_null(F.col("heading")))


def count_by_level(messages: DataFrame) -> DataFrame:
    """Count messages per ``level``: the text before the first colon, or all of it if none."""
    non_null_messages = messages.filter(F.col("message").isNotNull())
    return non_null_messages.groupBy(_extract_level(F.col("message"))).agg(
        F.count("*").alias("total")
    )


def explode_message_words(messages: DataFrame) -> DataFrame:
    """Explode ``message`` into one row per space-separated ``word`` longer than one character."""
    words = messages.withColumn("word", F.explode(split_at_spaces(F.col("message"))))
    return words.filter(F.length("word") > 1).drop("message")


def count_by_weekday_hour(messages: DataFrame) -> DataFrame:
    """Count messages per level, weekday and hour, grouping malformed ones under all-null keys."""
    header = F.col("heading")
    weekday = F.split_part(header, F.lit(" "), F.lit(2)).alias("weekday")
    hour = header.substr(-len("HHmm"), len("HH")).cast("int").alias("hour_of_day")
    grouped = _with_header(messages).groupBy(_extract_level(header), weekday, hour)
    return grouped.agg(F.count("*").alias("total"))


def get_top_patterns(messages: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent message bodies per level, masking digit runs as ``#``."""
    body_start = F.length("heading") + 2
    pattern = F.regexp_replace(F.substr("message", body_start), "[0-9]+", "#").alias(
        "pattern"
    )
    counts = (
        _with_header(messages)
        .filter(F.length("message") >= body_start)
        .groupBy(_extract_level(F.col("heading")), pattern)
        .agg(F.count("*").alias("total"), F.min("message_id").alias("first_message_id"))
    )
    return get_top_n_per_group(counts, ["level"], [F.desc("total"), "pattern"], limit)
