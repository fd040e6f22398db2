"""Time parsing and formatting that does not depend on the session time zone.

Spark's own string-to-timestamp cast reads text without an offset in the
session zone. Ticks without an offset are UTC, so text is first matched
against an explicit grammar and given a ``Z`` when it carries no offset.
Dates and formatted stamps are computed from epoch microseconds, so a
session in any zone gives the same answer.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# A date, optionally followed by a time of day, with no offset: read as UTC.
LOCAL_TIME_TEXT = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?$"
# A date, hour and minute; Spark reads no offset behind them unless there are seconds.
WITHOUT_SECONDS = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(?![:\d])"
# A date and time of day followed by ``Z``, ``UTC`` or an offset (``+05:30``, ``+0530``, ``+05``), blanks allowed before it.
ZONED_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?\s*(?:(Z|UTC|GMT)|([+-]\d{2})(?::?(\d{2}))?)$"


def _before_offset(text: Column) -> Column:
    return F.regexp_replace(text, r"\s*(?:Z|UTC|GMT|[+-]\d{2}(?::?\d{2})?)$", "")


def _offset(text: Column) -> Column:
    """The offset of a zoned time as ``Z`` or ``+hh:mm``."""
    hours, minutes = (F.regexp_extract(text, ZONED_TIME_TEXT, k) for k in (2, 3))
    return F.when(hours == "", F.lit("Z")).otherwise(F.concat(hours, F.lit(":"), F.when(minutes == "", F.lit("00")).otherwise(minutes)))


def parse_instant(text: Column) -> Column:
    """Parse tick time text into a TIMESTAMP instant.

    An offset or ``Z`` is honoured, text with no offset is UTC and a bare
    date is midnight UTC. Anything else, and impossible dates such as
    February 30, gives null; callers keep the row.
    """
    t = F.regexp_replace(F.trim(text), WITHOUT_SECONDS, "$1:00")
    time_of_day = F.nullif(F.regexp_extract(t, LOCAL_TIME_TEXT, 2), F.lit(""))
    as_utc = F.concat(
        F.regexp_extract(t, LOCAL_TIME_TEXT, 1),
        F.lit("T"),
        F.coalesce(time_of_day, F.lit("00:00:00")),
        F.lit("Z"),
    )
    return (
        F.when(t.rlike(LOCAL_TIME_TEXT), as_utc.try_cast("timestamp"))
        .when(t.rlike(ZONED_TIME_TEXT), F.concat(_before_offset(t), _offset(t)).try_cast("timestamp"))
        .otherwise(F.lit(None).cast("timestamp"))
    )


def _split_micros(micros: Column) -> tuple[Column, Column]:
    """Epoch day and microsecond of day, exact for any sign."""
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    day = ((micros - of_day) / F.lit(MICROS_PER_DAY)).cast("int")
    return day, of_day


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    day, _ = _split_micros(F.unix_micros(ts))
    return F.date_from_unix_date(day)


def local_date(ts: Column, zone: Column | str) -> Column:
    """Calendar date of an instant in an IANA zone, daylight saving applied.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant, so its epoch microseconds are the local wall-clock time.
    """
    zone_col = F.lit(zone) if isinstance(zone, str) else zone
    day, _ = _split_micros(F.unix_micros(F.from_utc_timestamp(ts, zone_col)))
    return F.date_from_unix_date(day)


def _pad(x: Column, width: int) -> Column:
    return F.lpad(x.cast("string"), width, "0")


def _utc_parts(ts: Column) -> tuple[Column, Column, Column, Column, Column]:
    day, of_day = _split_micros(F.unix_micros(ts))
    secs = (of_day / F.lit(1_000_000)).cast("long")
    return (
        F.date_from_unix_date(day).cast("string"),
        _pad((secs / F.lit(3600)).cast("long"), 2),
        _pad(((secs / F.lit(60)).cast("long")) % 60, 2),
        _pad(secs % 60, 2),
        _pad(of_day % 1_000_000, 6),
    )


def format_utc_offset(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS+00:00``: the instant in UTC with an explicit
    offset, so parsing the text gives back exactly the same instant."""
    date, hh, mi, ss, us = _utc_parts(ts)
    return F.concat(date, F.lit(" "), hh, F.lit(":"), mi, F.lit(":"), ss, F.lit("."), us, F.lit("+00:00"))


def format_utc_stamp(ts: Column) -> Column:
    """``yyyy-MM-dd_HH-mm-ss-SSSSSS`` in UTC: the landing label's time part."""
    date, hh, mi, ss, us = _utc_parts(ts)
    return F.concat(date, F.lit("_"), hh, F.lit("-"), mi, F.lit("-"), ss, F.lit("-"), us)
