"""Timestamp parsing and UTC date functions, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    left,
    lit,
    month,
    substring,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from clearwell.functions.expressions import ColumnOrName, as_column, is_true

_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"

# The time part of an ISO-8601 timestamp, with optional fractional seconds and time zone.
ISO_TIME = rf"T{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]+)?(?:Z|[+-]{_HOUR_MINUTE})?"

_ISO_8601 = rf"\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:{ISO_TIME})?\z"
_DATE_LENGTH = len("yyyy-MM-dd")
_OFFSET_LENGTH = len("+HH:mm")


def parse_instant(text: ColumnOrName) -> Column:
    """Parse ISO-8601 text as a timestamp, returning null for other formats and invalid dates.

    Offsets are applied, the zone defaults to UTC, the time defaults to midnight and precision is
    truncated to microseconds. A plain cast would also accept ``2020`` or ``2020-1-1 3:4``, and
    would interpret them in the session time zone.
    """
    text = as_column(text)
    length = F.length(text)
    sign = substring(text, -_OFFSET_LENGTH, 1)
    has_offset = (length > _DATE_LENGTH) & sign.isin("+", "-")
    local_time_as_utc = (
        when(text.endswith("Z"), text)
        .when(length == _DATE_LENGTH, concat(text, lit("T00:00:00Z")))
        .when(has_offset, concat(left(text, length - _OFFSET_LENGTH), lit("Z")))
        .otherwise(concat(text, lit("Z")))
    )
    minutes = substring(text, -5, 2).cast("long") * 60 + substring(text, -2, 2).cast(
        "long"
    )
    offset_minutes = when(~has_offset, 0).when(sign == "+", minutes).otherwise(-minutes)
    micros = (
        unix_micros(local_time_as_utc.try_cast("timestamp"))
        - offset_minutes * 60_000_000
    )
    return when(text.rlike(_ISO_8601), timestamp_micros(micros))


def is_invalid_instant(text: ColumnOrName) -> Column:
    """Return true for non-empty text that is not valid ISO-8601. Missing dates are not invalid."""
    return is_true((as_column(text) != "") & parse_instant(text).isNull())


def period_number(instant: ColumnOrName, duration: timedelta) -> Column:
    """Return the index, counted from the epoch, of the ``duration`` period holding the instant."""
    return floor(unix_seconds(instant) / duration.total_seconds())


def utc_date(instant: ColumnOrName) -> Column:
    return date_from_unix_date(period_number(instant, timedelta(days=1)).cast("int"))


def utc_year(instant: ColumnOrName) -> Column:
    return year(utc_date(instant))


def month_number(date: ColumnOrName) -> Column:
    """Return the months since year 0, so that a window frame can span an exact number of months."""
    return year(date) * 12 + month(date) - 1
