"""Date and time expressions that are independent of the session time zone.

Instants are truncated to UTC days and hours. Slots are wall-clock times (``timestamp_ntz``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    date_from_unix_date,
    lit,
    nullif,
    regexp_extract,
    replace,
    right,
    substring_index,
    timestamp_diff,
    timestamp_seconds,
    unix_seconds,
    when,
)

from clinicflow.functions.numbers import floor_div

HOUR_SECONDS = 3_600
DAY_SECONDS = 24 * HOUR_SECONDS
HOUR_MS = 1_000 * HOUR_SECONDS
SECOND_MICROS = 1_000_000
HOUR_MICROS = HOUR_SECONDS * SECOND_MICROS
WEEK_HOURS = 168

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_SECONDS_PATTERN = r":[0-5]\d(?:\.\d+)?"
_SLOT_PATTERN = rf"\A({_DATE_PATTERN}[T ]{_HOUR_MINUTE_PATTERN}(?:{_SECONDS_PATTERN})?)(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"
RFC_3339_PATTERN = rf"{_DATE_PATTERN}[Tt]{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}(?:[Zz]|[+-]{_HOUR_MINUTE_PATTERN})"


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(
        floor_div(unix_seconds(instant), DAY_SECONDS).cast("int")
    )


def epoch_hour(instant: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor_div(unix_seconds(instant), HOUR_SECONDS)


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of an `epoch_hour`."""
    return timestamp_seconds(hour * HOUR_SECONDS)


def utc_month(instant: Column | str) -> Column:
    return date_format(utc_date(instant), "yyyy-MM")


def parse_instant(text: Column) -> Column:
    """Parse a string matching `RFC_3339_PATTERN` as a timestamp; null if the date is invalid."""
    normalized = replace(replace(text, lit("t"), lit("T")), lit("z"), lit("Z"))
    return normalized.try_cast("timestamp")


def parse_slot(text: Column | str) -> Column:
    """Parse a submitted date and time as a slot, ignoring any UTC offset; null if invalid."""
    return nullif(regexp_extract(text, _SLOT_PATTERN, 1), lit("")).try_cast(
        "timestamp_ntz"
    )


def slot_literal(value: datetime) -> Column:
    return lit(value.isoformat()).cast("timestamp_ntz")


def slot_month(slot_col: str) -> Column:
    return date_format(col(slot_col).cast("date"), "yyyy-MM")


def slot_micros(slot_col: str) -> Column:
    """Return microseconds since the Unix epoch, interpreting the slot as UTC."""
    return timestamp_diff(
        "MICROSECOND", slot_literal(datetime(1970, 1, 1)), col(slot_col)
    )


def format_slot_iso(slot_col: str) -> Column:
    """Format a slot as ISO 8601 with second precision, e.g. ``2024-07-04T09:05:00``."""
    whole_seconds = substring_index(col(slot_col).cast("string"), ".", 1)
    return replace(whole_seconds, lit(" "), lit("T"))


def format_slot_date(slot_col: str) -> Column:
    """Format a slot's date as month/day/year, e.g. ``7/4/2024``."""
    return date_format(col(slot_col).cast("date"), "M/d/yyyy")


def format_slot_time(slot_col: str) -> Column:
    """Format a slot's time as ``9:05:00 AM``. ``date_format`` would shift slots in a DST gap."""
    hour = F.hour(slot_col)
    minutes_and_seconds = right(format_slot_iso(slot_col), lit(len(":mm:ss")))
    am_pm = when(hour < 12, " AM").otherwise(" PM")
    return concat(((hour + 11) % 12 + 1).cast("string"), minutes_and_seconds, am_pm)
