"""Day arithmetic on naive (timestamp_ntz) event times.

All CRM times are wall-clock values without a zone. Differences of two
timestamp_ntz values are zone-free in Spark, so day counts never depend on
the session time zone or on daylight-saving changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp_ntz literal (a plain datetime literal would be zoned)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp_ntz, zone-free.

    Built from the calendar date and the wall-clock parts, which Spark reads
    from a timestamp_ntz without any zone; timestampdiff or unix_micros
    would first convert it to a zoned timestamp in the session zone.
    """
    t = _col(col)
    day = F.unix_date(t.cast("date")).cast("long")
    seconds = F.extract(F.lit("SECOND"), t)
    return (
        day * F.lit(MICROS_PER_DAY)
        + F.hour(t).cast("long") * F.lit(3_600_000_000)
        + F.minute(t).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def floor_days(micros: Column) -> Column:
    """floor(micros / 24 hours) as a bigint, exact for any sign.

    The rest of a day is taken off first, so that the quotient is whole.
    """
    return F.round((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def days_between(start: Column | str, end: Column | str) -> Column:
    """floor((end - start) / 24 hours) as a bigint; NULL if either side is NULL.

    Whole elapsed days, not calendar midnights: an event six hours after the
    reference instant gives -1, and two visits 23 hours apart give 0.
    """
    return floor_days(epoch_micros(end) - epoch_micros(start))
