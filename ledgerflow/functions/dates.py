"""Date and timestamp expressions. All use UTC regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Inclusive epoch millisecond bounds for years 1 to 9999.
_FIRST_MS = -62_135_596_800_000
_LAST_MS = 253_402_300_799_999

_YEAR = r"(?!0000)\d{4}"


@dataclass(frozen=True)
class DateFormat:
    """A date format, defined by a full-match regex and a conversion to ISO year-month-day order."""

    name: str
    pattern: str
    to_iso: Callable[[Column], Column]

    def matches(self, text: Column) -> Column:
        return F.trim(text).rlike(rf"^(?:{self.pattern})\z")


def _make_slash_format(name: str, replacement: str) -> DateFormat:
    pattern = rf"(\d\d?)/(\d\d?)/({_YEAR})"
    return DateFormat(
        name, pattern, lambda text: F.regexp_replace(text, pattern, replacement)
    )


ISO = DateFormat(
    "iso", rf"{_YEAR}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d+)?)?", lambda text: text
)
MONTH_FIRST = _make_slash_format("slash", "$3-$1-$2")
DAY_FIRST = _make_slash_format("day_first", "$3-$2-$1")
MONTH_NAME = DateFormat(
    "month_name",
    r"\d\d?-[A-Za-z]{3}-\d\d",
    lambda text: F.try_to_date(text, "d-MMM-yy").cast("string"),
)
STATEMENT_FORMATS = (ISO, MONTH_FIRST, MONTH_NAME)
FORMAT_BY_NAME = {fmt.name: fmt for fmt in (*STATEMENT_FORMATS, DAY_FIRST)}


def parse_date(
    text: Column, formats: Sequence[DateFormat] = STATEMENT_FORMATS
) -> Column:
    """Parse `text` as a timestamp using the first matching format. Return null for unmatched or invalid dates."""
    iso_text = F.coalesce(
        *[F.when(fmt.matches(text), fmt.to_iso(F.trim(text))) for fmt in formats]
    )
    return _parse_as_utc(F.regexp_replace(iso_text, r"^[^:]++\z", "$0 00:00:00"))


def epoch() -> Column:
    """Return 1970-01-01 00:00:00, the sentinel for a missing date in stored ledgers."""
    return F.timestamp_seconds(F.lit(0))


def date_or_epoch(instant: Column) -> Column:
    return F.coalesce(instant, epoch())


def is_known_date(instant: Column) -> Column:
    """Check whether a timestamp is later than the epoch sentinel used for missing dates."""
    return instant > epoch()


def truncate_to_seconds(instant: Column) -> Column:
    """Round a timestamp down to whole seconds, including timestamps before 1970."""
    return F.timestamp_seconds(F.unix_seconds(instant))


def format_seconds(instant: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, dropping fractional seconds."""
    return epoch_ms_to_timestamp_ntz(F.unix_seconds(instant) * SECOND_MS).cast("string")


def valid_epoch_ms(epoch_ms: Column) -> Column:
    """Replace values outside years 1 to 9999, such as epochs sent in nanoseconds, with null."""
    return F.when(epoch_ms.between(_FIRST_MS, _LAST_MS), epoch_ms)


def epoch_ms_to_timestamp_ntz(epoch_ms: Column) -> Column:
    """Convert valid epoch milliseconds to the UTC `timestamp_ntz` that streaming sinks store."""
    return F.timestamp_add("MILLISECOND", epoch_ms, _epoch_ntz())


def cast_in_utc(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a column, interpreting `timestamp_ntz` as UTC. Spark's own cast uses the session time zone."""
    if (source_type, target_type) == (TimestampType(), TimestampNTZType()):
        return F.timestamp_add("MICROSECOND", F.unix_micros(value), _epoch_ntz())
    if (source_type, target_type) == (TimestampNTZType(), TimestampType()):
        return _parse_as_utc(value.cast("string"))
    return value.cast(target_type)


def floor_ms(epoch_ms: Column, interval_ms: int) -> Column:
    """Round `epoch_ms` down to the start of its epoch-aligned interval of length `interval_ms`."""
    return epoch_ms - F.pmod(epoch_ms, F.lit(interval_ms))


def utc_day(instant: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_millis(instant) / DAY_MS).cast("int"))


def utc_month(instant: Column) -> Column:
    """Return the first day of the UTC month, or null if the timestamp is null or not after the epoch sentinel."""
    return F.when(is_known_date(instant), F.trunc(utc_day(instant), "month"))


def months_since_epoch(day: Column) -> Column:
    """Return the number of months since January 1970."""
    return (F.year(day) - 1970) * 12 + F.month(day) - 1


def _parse_as_utc(timestamp_text: Column) -> Column:
    return F.concat(timestamp_text, F.lit("Z")).try_cast("timestamp")


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
