"""UTC days and hours of timestamps, whatever time zone the session has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR = 3_600_000_000


def utc_day(ts: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(24 * _HOUR)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_HOUR)) * F.lit(_HOUR))
