"""Building wall-clock timestamps from the date and time spellings of each agency.

All results are ``timestamp_ntz`` (no zone). Every builder returns NULL for text it cannot read,
including impossible dates such as ``2019-02-30`` and times such as ``24:10``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldobs.functions.numbers import parse_whole

# Day zero of spreadsheet date serials in the 1900 system (serial 61 is 1900-03-01).
SERIAL_EPOCH = dt.date(1899, 12, 30)
MILLIS_PER_DAY = 86_400_000
SECONDS_PER_DAY = 86_400
# Serials inside the range of valid dates (0001-01-01 .. 9999-12-31).
_MIN_SERIAL, _MAX_SERIAL = -693_593, 2_958_465


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).try_cast("int")


def _seconds_of_day(hour: Column, minute: Column, second: Column) -> Column:
    valid = hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59)
    return F.when(valid, hour * 3600 + minute * 60 + second)


def _at_seconds(day_start: Column, seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, day_start)


def make_day(year: Column, month: Column, day: Column) -> Column:
    """Midnight of a calendar date, NULL when the date does not exist."""
    return F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))


def combine_iso_datetime(date_text: Column | str, time_text: Column | str,
                         shift_hours: int = 0) -> Column:
    """``yyyy-MM-dd`` plus ``H:mm``/``HH:mm`` (surrounding blanks ignored), shifted by whole hours."""
    date_s, time_s = F.trim(_col(date_text)), F.trim(_col(time_text))
    date_re, time_re = r"^(\d{4})-(\d{2})-(\d{2})$", r"^(\d{1,2}):(\d{2})$"
    day = make_day(_part(date_s, date_re, 1), _part(date_s, date_re, 2), _part(date_s, date_re, 3))
    secs = _seconds_of_day(_part(time_s, time_re, 1), _part(time_s, time_re, 2), F.lit(0))
    ok = date_s.rlike(date_re) & time_s.rlike(time_re)
    stamp = F.when(ok, _at_seconds(day, secs))
    return shift_hours_by(stamp, shift_hours) if shift_hours else stamp


def shift_hours_by(ts: Column | str, hours: int) -> Column:
    """A fixed shift between zones without daylight saving, such as Central to Eastern Standard."""
    return F.timestamp_add("HOUR", F.lit(hours), _col(ts))


def time_of_day_seconds(time_text: Column | str) -> Column:
    """Seconds since midnight from ``H:mm``, ``HH:mm:ss``, the time part of a datetime, or a day
    fraction in [0, 1) rounded to the nearest second. NULL for anything else."""
    t = F.trim(_col(time_text))
    clock_re = r"^(\d{1,2}):(\d{2})(?::(\d{2}))?$"
    stamp_re = r"^\d{4}-\d{1,2}-\d{1,2}[ T](\d{1,2}):(\d{2})(?::(\d{2}))?(?:\.\d+)?$"
    fraction_re = r"^(0?\.\d+|0(\.\d*)?)$"

    def clock(pattern: str) -> Column:
        sec = F.coalesce(_part(t, pattern, 3), F.lit(0))
        return _seconds_of_day(_part(t, pattern, 1), _part(t, pattern, 2), sec)

    fraction = t.try_cast("double")
    return (F.when(t.rlike(clock_re), clock(clock_re))
            .when(t.rlike(stamp_re), clock(stamp_re))
            .when(t.rlike(fraction_re) & (fraction < 1),
                  F.round(fraction * SECONDS_PER_DAY).cast("int")))


def combine_us_datetime(date_text: Column | str, time_text: Column | str) -> Column:
    """Unpadded ``M/d/yyyy`` plus a time in any spelling :func:`time_of_day_seconds` reads."""
    d = F.trim(_col(date_text))
    date_re = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
    day = make_day(_part(d, date_re, 3), _part(d, date_re, 1), _part(d, date_re, 2))
    return F.when(d.rlike(date_re), _at_seconds(day, time_of_day_seconds(time_text)))


def epoch_day_start(millis: Column) -> Column:
    """Midnight of the calendar day containing an epoch-millisecond instant, read without zone."""
    days = F.floor(millis / F.lit(MILLIS_PER_DAY)).cast("int")
    return F.date_add(F.lit(dt.date(1970, 1, 1)), days).cast("timestamp_ntz")


def combine_epoch_millis(date_millis: Column | str, time_millis: Column | str) -> Column:
    """The calendar date of one epoch-millisecond value at the time of day of another, in whole
    seconds. Both arguments are text or numbers; anything but a whole number gives NULL."""
    d_ms, t_ms = parse_whole(_col(date_millis).cast("string")), parse_whole(_col(time_millis).cast("string"))
    in_range = d_ms.between(-62_135_596_800_000, 253_402_300_799_000)
    seconds = F.floor(F.pmod(t_ms, F.lit(MILLIS_PER_DAY)) / 1000).cast("int")
    return F.when(in_range & t_ms.isNotNull(), _at_seconds(epoch_day_start(d_ms), seconds))


def serial_to_date(serial: Column | str) -> Column:
    """A spreadsheet date serial (text or number, whole) to a date: 1899-12-30 plus n days."""
    n = parse_whole(_col(serial).cast("string"))
    return F.when(n.between(_MIN_SERIAL, _MAX_SERIAL),
                  F.date_add(F.lit(SERIAL_EPOCH), n.cast("int")))


SQL_STYLE = "yyyy-MM-dd HH:mm:ss"
# ISO text with the Eastern Standard offset written out, since stored times are EST wall clock.
ISO_EASTERN_STANDARD = "yyyy-MM-dd'T'HH:mm:ss'-05:00'"


def format_timestamp(ts: Column | str, style: str = "sql") -> Column:
    """``sql``: ``yyyy-MM-dd HH:mm:ss``; ``iso``: ``yyyy-MM-ddTHH:mm:ss-05:00``."""
    pattern = {"sql": SQL_STYLE, "iso": ISO_EASTERN_STANDARD}[style]
    return F.date_format(_col(ts), pattern)
