"""Snapshot slot times, file names and URLs.

A feed publishes one snapshot per slot.  The slot time appears in the local
file name as ``yyyyMMddHHmmssZ.json`` and in the remote path as
``yyyy/MM/dd/HHmmssZ.json.gz``.  All times are UTC wall clock held as
``timestamp_ntz``; names are built from the digits of ``cast(ts as string)``
so the session time zone never shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A landed snapshot file: the slot time to the second, a 'Z', the JSON suffix,
# optionally gzip's suffix.
SNAPSHOT_NAME_PATTERN = r"^[0-9]{14}Z\.json(\.gz)?\z"
# The same names without the optional '.gz', as a '*.json' listing sees them.
PLAIN_SNAPSHOT_NAME_PATTERN = r"^[0-9]{14}Z\.json\z"
# Remote snapshot URL: https, a host and path without white space or ':',
# then the dated slot path.
SNAPSHOT_URL_PATTERN = r"^(https://[^\s:]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{6})Z\.json\.gz\z"


def is_snapshot_name(file_name: Column) -> Column:
    """True when the name has the landed-snapshot form (time digits unchecked)."""
    return file_name.rlike(SNAPSHOT_NAME_PATTERN)


def digits_to_ts(digits: Column) -> Column:
    """Parse 14 digits yyyyMMddHHmmss into a timestamp_ntz; null if not a real time."""
    def part(start: int, length: int) -> Column:
        return F.substring(digits, start, length).cast("int")

    sec = part(13, 2)
    ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), sec)
    return F.when(digits.rlike(r"^[0-9]{14}\z") & (sec < 60), ts)


def name_time(file_name: Column) -> Column:
    """Slot time of a snapshot file name, null for any other name."""
    return F.when(is_snapshot_name(file_name), digits_to_ts(F.substring(file_name, 1, 14)))


def ts_digits(ts: Column) -> Column:
    """yyyyMMddHHmmss digits of a whole-second timestamp_ntz."""
    text = F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)
    return F.regexp_replace(text, "[^0-9]", "")


def slot_file_name(ts: Column) -> Column:
    """Local file name of the slot: yyyyMMddHHmmssZ.json."""
    return F.concat(ts_digits(ts), F.lit("Z.json"))


def slot_url(base_url: Column, ts: Column) -> Column:
    """Remote URL of the slot: base URL without trailing '/', then yyyy/MM/dd/HHmmssZ.json.gz."""
    d = ts_digits(ts)
    return F.concat(
        F.regexp_replace(base_url, "/+$", ""), F.lit("/"),
        F.substring(d, 1, 4), F.lit("/"), F.substring(d, 5, 2), F.lit("/"),
        F.substring(d, 7, 2), F.lit("/"), F.substring(d, 9, 6), F.lit("Z.json.gz"))


def hour_start(ts: Column) -> Column:
    """Timestamp truncated to the hour, kept as timestamp_ntz."""
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def minute_start(ts: Column) -> Column:
    """Timestamp truncated to the minute, kept as timestamp_ntz."""
    return F.date_trunc("minute", ts).cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 of a UTC wall-clock timestamp_ntz, with microseconds."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts.cast("timestamp_ntz")) / F.lit(1e6)


def seconds_between(start: Column, end: Column) -> Column:
    """end minus start in seconds, with microseconds as a fraction (no time zone)."""
    return F.timestamp_diff("MICROSECOND", start.cast("timestamp_ntz"),
                            end.cast("timestamp_ntz")) / F.lit(1e6)
