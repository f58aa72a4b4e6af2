"""UTC calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Epoch seconds for the start of year 1 and the end of year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def time_bucket(seconds: Column, width: int) -> Column:
    """Return a timestamp's ``width``-second bucket index. Exact for any 64-bit value."""
    quotient = F.call_function("div", seconds, F.lit(width))
    return quotient - (seconds < quotient * width).cast("long")


def is_valid_epoch(seconds: Column) -> Column:
    """Check that epoch seconds fall in years 1 to 9999. Other values indicate a faulty clock."""
    return seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if they fail `is_valid_epoch`."""
    epoch_day = time_bucket(seconds, SECONDS_PER_DAY).try_cast("int")
    return F.when(is_valid_epoch(seconds), F.date_from_unix_date(epoch_day))


def utc_year(seconds: Column) -> Column:
    """Return the UTC year of epoch seconds, or null if `utc_date` is null."""
    return F.year(utc_date(seconds))


def start_of_year(date: Column) -> Column:
    """Return the start of the UTC year containing ``date``, in epoch seconds."""
    return F.unix_date(F.trunc(date, "year")).cast("long") * SECONDS_PER_DAY
