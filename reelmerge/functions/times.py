"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the resolution of a Spark timestamp.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def periods_since_epoch(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index, counted from the epoch, of the hour, day or other fixed period containing the timestamp."""
    micros = F.unix_micros(timestamp)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(period_micros)), F.lit(period_micros)
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        periods_since_epoch(timestamp, MICROS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    day = utc_date(timestamp)
    return F.date_sub(day, F.weekday(day))


def delay_micros() -> Column:
    """Return an update's delivery latency in microseconds. It can be negative if the provider's clock is ahead."""
    return F.unix_micros("received_at") - F.unix_micros("sent_at")
