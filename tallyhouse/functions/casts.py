"""Safe casts for loosely typed strings. Invalid values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    timestamp_millis,
    timestamp_seconds,
    when,
)

# Spark's casts also accept "NaN", "1f", "yes" or a bare "10:30", so validate the format first.
_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}"

# The SQL timestamp range, 0001-01-01 to 9999-12-31T23:59:59, in epoch seconds.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def as_double(text: Column) -> Column:
    """Parse a decimal number as a double."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def as_long(text: Column) -> Column:
    """Parse a 64-bit integer, also accepting forms like `12.0`."""
    number = as_double(text)
    return coalesce(
        text.try_cast("bigint"), when(number % 1 == 0, number.try_cast("bigint"))
    )


def as_int(text: Column) -> Column:
    """Parse a 32-bit integer."""
    return as_long(text).try_cast("int")


def as_boolean(text: Column) -> Column:
    """Parse `true` or `false` as a boolean."""
    return when(text == "true", True).when(text == "false", False)


def as_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("timestamp"))


def compact_date(text: Column) -> Column:
    """Parse a `YYYYMMDD` date."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"^\d{8}\z"), iso_date.try_cast("date"))


def epoch_seconds(text: Column) -> Column:
    """Parse epoch seconds as a timestamp. The billing system's 0 ("never") becomes null."""
    seconds = text.try_cast("double")
    is_valid = (seconds != 0) & seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return timestamp_seconds(when(is_valid, seconds))


def epoch_millis(text: Column) -> Column:
    """Parse epoch milliseconds as a timestamp."""
    millis = text.try_cast("bigint")
    in_range = millis.between(
        _MIN_EPOCH_SECONDS * 1000, _MAX_EPOCH_SECONDS * 1000 + 999
    )
    return timestamp_millis(when(in_range, millis))
