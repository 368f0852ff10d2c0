"""Date and time helpers that never depend on the session time zone.

Epoch seconds and timestamps are reduced to calendar days with integer
arithmetic on the instant, or through ``TIMESTAMP_NTZ`` wall clocks and
``convert_timezone`` when a named zone is wanted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
MICROS_PER_MINUTE = 60_000_000
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_of_epoch(seconds) -> Column:
    """UTC calendar date of epoch seconds (0 gives 1970-01-01)."""
    s = _col(seconds)
    return F.date_from_unix_date(F.floor(s / SECONDS_PER_DAY).cast("int"))


def utc_day_of_timestamp(ts) -> Column:
    """UTC calendar date of a timestamp instant."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / (SECONDS_PER_DAY * 1_000_000)).cast("int")
    )


def utc_wall_clock(seconds) -> Column:
    """Epoch seconds as a ``TIMESTAMP_NTZ`` holding the UTC wall clock."""
    return F.timestamp_add("SECOND", F.floor(_col(seconds)), F.expr(EPOCH_NTZ))


def day_in_zone(seconds, zone) -> Column:
    """Calendar date of epoch seconds in an IANA zone (a zone name or a Column)."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    wall = F.convert_timezone(F.lit("UTC"), z, utc_wall_clock(seconds))
    return F.to_date(wall)


def minute_utc(ts) -> Column:
    """A timestamp truncated to its UTC minute (instant arithmetic)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / MICROS_PER_MINUTE) * MICROS_PER_MINUTE)


def parse_iso_date(text) -> Column:
    """Strict ``yyyy-MM-dd`` parse of a text; NULL when it is not a valid date."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def quarter_start(d) -> Column:
    """First day of the calendar quarter of a date."""
    return F.trunc(_col(d), "quarter")


def year_start(d) -> Column:
    """First day of the calendar year of a date."""
    return F.trunc(_col(d), "year")


def millis_between(start, end) -> Column:
    """Milliseconds from one timestamp instant to another, as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / 1000.0
