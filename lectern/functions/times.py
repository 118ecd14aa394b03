"""Expressions for timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lectern.functions.named import register_sql_function

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_TIMESTAMP_PATTERN = (
    r"\A *(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} *\z"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-M-d HH:mm:ss`` timestamp, ignoring surrounding spaces; null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def month_name(month_number: Column) -> Column:
    """Return the English name of month 1 to 12, or null for null input."""
    return F.get(F.lit(list(MONTH_NAMES)), month_number - 1)


def register_month_name(spark: SparkSession) -> None:
    """Register SQL function ``month_name_of(text)``; null if :func:`parse_time` would be null."""
    month_literals = ", ".join(f"'{name}'" for name in MONTH_NAMES)
    time = f"CASE WHEN written RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast(written AS TIMESTAMP_NTZ) END"
    body = f"get(array({month_literals}), month({time}) - 1)"
    register_sql_function(spark, "month_name_of", "written STRING", "STRING", body)


def month_start(time: Column) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return F.trunc(time.cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def to_epoch_seconds(time: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch, negative before 1970."""
    return (time - F.expr(_EPOCH)).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`to_epoch_seconds`."""
    return F.expr(_EPOCH) + seconds.cast("interval second")


def to_epoch_hours(time: Column) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return F.floor(to_epoch_seconds(time) / HOUR_SECONDS)


def from_epoch_hours(hours: Column) -> Column:
    """Return the start timestamp of an epoch hour from :func:`to_epoch_hours`."""
    return from_epoch_seconds(hours * HOUR_SECONDS)
