"""Date and time expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Publication times the corpus accepts: 'yyyy-MM-dd', 'T' or one space,
# 'HH:mm:ss', an optional fraction, then 'Z', '+hh:mm'/'-hh:mm' or nothing
# (UTC). Groups: 1 date, 2 time, 3 fraction digits, 4 zone.
PUBLISHED_AT = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?\z"

# A search bound: a calendar day.
DAY = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_published_at(c) -> Column:
    """Publish instant of a ``publishedAt`` string, or null when it does not parse.

    The string is rewritten into one canonical form with an explicit offset,
    so the instant never depends on the session time zone. Fractions beyond
    microseconds are truncated.
    """
    s = _col(c)
    ok = s.rlike(PUBLISHED_AT)
    date = F.regexp_extract(s, PUBLISHED_AT, 1)
    time = F.regexp_extract(s, PUBLISHED_AT, 2)
    frac = F.rpad(F.substring(F.regexp_extract(s, PUBLISHED_AT, 3), 1, 6), 6, "0")
    zone = F.regexp_extract(s, PUBLISHED_AT, 4)
    zone = F.when(zone == "", F.lit("Z")).otherwise(zone)
    canonical = F.concat(date, F.lit("T"), time, F.lit("."), frac, zone)
    parsed = F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return F.when(ok, parsed)


def parse_day(c) -> Column:
    """A ``yyyy-MM-dd`` string as a DATE; null when absent or not a valid day."""
    s = _col(c)
    return F.when(s.rlike(DAY), F.try_to_date(s, "yyyy-MM-dd"))


def day_start(day) -> Column:
    """00:00 UTC of a DATE, as a TIMESTAMP instant."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * 86400)


def utc_day(ts) -> Column:
    """The UTC calendar day of a TIMESTAMP instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))
