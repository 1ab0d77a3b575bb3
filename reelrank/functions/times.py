"""UTC date arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
LAST_SECOND_BEFORE_2100 = 4_102_444_799


def is_plausible_time(epoch_seconds: Column) -> Column:
    """Check whether a Unix timestamp falls in 1970-2099, which rules out millisecond values."""
    return epoch_seconds.between(0, LAST_SECOND_BEFORE_2100)


def day_number(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to whole UTC days since the epoch."""
    return floor(epoch_seconds / SECONDS_PER_DAY).cast("int")


def utc_day(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(day_number(epoch_seconds))


def received_on() -> Column:
    """Return the UTC date of ``received_at``."""
    return utc_day(unix_seconds("received_at"))
