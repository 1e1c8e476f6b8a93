"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Announcement dates: year:month:day'T'hour:minute:second, fields other than
# the year possibly without leading zeros, e.g. 2026:3:2T1:2:3.
ANNOUNCEMENT_DATE = r"^([0-9]{4}):([0-9]{1,2}):([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-5]?[0-9])\z"


def parse_announcement_date(text: Column, zone: str = "UTC") -> Column:
    """Timestamp of an announcement date, or null when the text is malformed
    or names an impossible time (month 13, 31 February)."""
    parts = [F.regexp_extract(text, ANNOUNCEMENT_DATE, i).cast("int") for i in range(1, 7)]
    return F.when(text.rlike(ANNOUNCEMENT_DATE),
                  F.try_make_timestamp(*parts, F.lit(zone)))


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to the hour, computed on the epoch (always UTC)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
