"""Time arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def microseconds_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(timestamp_col: str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date_col: str) -> Column:
    return F.timestamp_seconds(F.unix_date(date_col).cast("bigint") * SECONDS_PER_DAY)
