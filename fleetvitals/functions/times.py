"""Arithmetic and formatting for the telemetry's timezone-naive UTC timestamps.

Spark's `date_format`, `date_trunc` and `timestampdiff` convert such timestamps through the session
time zone, which shifts those that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

import re
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
HOUR = timedelta(hours=1)

_TIMESTAMP_PATTERN = r"^(\d\d)(\d\d)-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d).*"
_FORMAT_TOKEN_GROUPS = {
    "yyyy": "$1$2",
    "yy": "$2",
    "MM": "$3",
    "dd": "$4",
    "HH": "$5",
    "mm": "$6",
    "ss": "$7",
}


def as_utc(value: datetime) -> datetime:
    """Convert to a naive UTC datetime. A naive `value` is assumed to be UTC."""
    return value.replace(tzinfo=None) - (value.utcoffset() or timedelta())


def timestamp_lit(value: datetime) -> Column:
    """Return `value` as a `timestamp_ntz` literal in UTC."""
    return F.lit(as_utc(value).isoformat(sep=" ")).cast("timestamp_ntz")


def decimal_seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in seconds, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18, 6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in fractional seconds, as a double."""
    return decimal_seconds_between(start, end).cast("double")


def time_bucket_index(timestamp: Column, bucket_size: timedelta = HOUR) -> Column:
    """Return the index of the time bucket containing `timestamp`. The index is non-decreasing over time."""
    return F.floor(
        (timestamp - timestamp_lit(EPOCH)).cast("bigint") / bucket_size.total_seconds()
    )


def time_bucket_start(timestamp: Column, bucket_size: timedelta = HOUR) -> Column:
    """Round `timestamp` down to a multiple of `bucket_size`."""
    return timestamp_lit(EPOCH) + F.lit(bucket_size) * time_bucket_index(
        timestamp, bucket_size
    )


def to_micros(timestamp: Column) -> Column:
    """Convert `timestamp` to integer microseconds since the Unix epoch."""
    return (decimal_seconds_between(timestamp_lit(EPOCH), timestamp) * 1_000_000).cast(
        "bigint"
    )


def from_micros(micros: Column) -> Column:
    """Inverse of `to_micros`."""
    return timestamp_lit(EPOCH) + F.lit(timedelta(microseconds=1)) * micros


def to_zoned_timestamp(timestamp: Column) -> Column:
    """Convert to the equivalent timezone-aware timestamp, as required by watermarks."""
    return F.timestamp_seconds(decimal_seconds_between(timestamp_lit(EPOCH), timestamp))


def format_time(timestamp: Column, pattern: str) -> Column:
    """Format `timestamp` as a string; `pattern` may use yyyy, yy, MM, dd, HH, mm and ss."""
    replacement = re.sub(
        "|".join(_FORMAT_TOKEN_GROUPS),
        lambda match: _FORMAT_TOKEN_GROUPS[match[0]],
        pattern,
    )
    return F.regexp_replace(timestamp.cast("string"), _TIMESTAMP_PATTERN, replacement)


def weekday_name(timestamp: Column) -> Column:
    """Return the English weekday name, such as Sunday."""
    return F.date_format(timestamp.cast("date"), "EEEE")


def parse_printed_time(text: Column, clock: str = "HH:mm:ss") -> Column:
    """Read a time printed like 28-OCT-2024 08:25:35; null for any other form or an unreal time."""
    format_regex = rf"^[0-9]{{2}}-[A-Za-z]{{3}}-(?!0000)[0-9]{{4}} {re.sub('[Hms]', '[0-9]', clock)}\z"
    parsed_date = F.try_to_date(F.substring(text, 1, 11), "dd-MMM-yyyy")
    iso_text = F.concat(parsed_date.cast("string"), F.substr(text, F.lit(12)))
    return F.when(text.rlike(format_regex), iso_text.try_cast("timestamp_ntz"))
