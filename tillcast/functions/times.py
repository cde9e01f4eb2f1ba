"""Wall-clock timestamps and Monday-to-Sunday weeks, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import extract, from_csv, lit, next_day, to_date, trunc, when

_ISO_TIME = r"\A(?!0000)\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2})?\z"


def timestamp_literal(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal, using midnight for dates."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    """Convert a Python date to a Spark date literal."""
    return lit(value.isoformat()).cast("date")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the week containing ``timestamp``."""
    return trunc(to_date(timestamp), "week")


def following_monday(timestamp: Column | str) -> Column:
    """Return the Monday after the week containing ``timestamp``."""
    return next_day(to_date(timestamp), "Mon")


def whole_days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour periods between two timestamps; one evening to the next morning is 0."""
    return extract(lit("day"), end - start)


def parse_time(text: Column, pattern: str | None = None) -> Column:
    """Parse ``text`` as a timestamp, returning null if it is invalid.

    Without a Spark datetime ``pattern``, the expected format is ``yyyy-MM-dd``, optionally
    followed by a space or ``T`` and ``HH:mm:ss``.
    """
    if pattern is None:
        return when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))
    # The CSV parser is the only built-in that parses a pattern to timestamp_ntz without raising.
    options = {"timestampNTZFormat": pattern, "sep": "\0"}
    return from_csv(text, "time timestamp_ntz", options)["time"]
