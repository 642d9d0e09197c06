"""Timestamp parsing and calendar parts, always in UTC.

Calendar parts are computed from the epoch instant, so the answer does not
depend on the session time zone: the UTC day number is ``floor(seconds/86400)``
and the hour the remainder.  Text times are matched against an exact pattern
and assembled with an explicit zone instead of relying on the session setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# 'yyyy-MM-dd HH:mm:ss'
FIXED_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
# ISO 8601 date-time with 'T', optional fraction and optional zone (Z or +hh:mm).
ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"


def _part(text: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(text, pattern, i)


def parse_fixed_utc(text: Column) -> Column:
    """Parse text exactly in 'yyyy-MM-dd HH:mm:ss' as a UTC time; null otherwise.

    The regular expression checks the exact shape; the text is then parsed with
    an explicit 'Z' zone, so the session time zone plays no part.
    """
    ok = text.rlike(FIXED_PATTERN)
    return F.when(ok, F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))


def parse_iso_utc(text: Column) -> Column:
    """Parse an ISO 8601 date-time ('T', optional fraction, 'Z' or offset; none means UTC)."""
    ok = text.rlike(ISO_PATTERN)
    p = [_part(text, ISO_PATTERN, i) for i in range(1, 9)]
    frac = F.when(p[6] == "", F.lit("0")).otherwise(F.concat(F.lit("0"), p[6]))
    seconds = (p[5].cast("decimal(16,6)") + F.substring(frac, 1, 8).cast("decimal(16,6)")).cast(
        "decimal(16,6)"
    )
    zone = F.when((p[7] == "") | (p[7] == "Z"), F.lit("UTC")).otherwise(p[7])
    ts = F.try_make_timestamp(
        p[0].cast("int"), p[1].cast("int"), p[2].cast("int"), p[3].cast("int"), p[4].cast("int"),
        seconds, zone,
    )
    return F.when(ok, ts)


def parse_fixed_then_iso(text: Column) -> Column:
    """The fixed pattern first, then ISO 8601; null for any other form."""
    return F.coalesce(parse_fixed_utc(text), parse_iso_utc(text))


MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def _floor_div(num: Column, den: int) -> Column:
    """Exact floor division of a long by a positive constant (the numerator is made a multiple first)."""
    return ((num - F.pmod(num, F.lit(den))) / F.lit(den)).cast("long")


def utc_day(ts: Column) -> Column:
    """Days since 1970-01-01 of the instant's UTC date."""
    return _floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int")


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(utc_day(ts))


def utc_hour(ts: Column) -> Column:
    """Hour of the day (0-23) of the instant in UTC."""
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    return _floor_div(micros, 3600 * 1_000_000).cast("int")


def days_between(later: Column, earlier: Column) -> Column:
    """Calendar days in UTC from the date of ``earlier`` to the date of ``later``."""
    return (utc_day(later) - utc_day(earlier)).cast("int")
