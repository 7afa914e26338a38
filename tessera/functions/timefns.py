"""Date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

WALL_CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock_in_zone(text: ColumnOrName, zone: str = "GMT") -> Column:
    """Read ``'yyyy-MM-dd HH:mm:ss'`` text as a wall-clock time in ``zone``
    and return the instant.  Any other form, or an invalid calendar time,
    gives NULL."""
    t = _col(text)
    valid = t.rlike(WALL_CLOCK_PATTERN) & F.try_to_timestamp(
        t, F.lit("yyyy-MM-dd HH:mm:ss")
    ).isNotNull()
    parts = [F.substring(t, start, length).cast("int") for start, length in
             ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))]
    seconds = F.substring(t, 18, 2).cast("decimal(8,6)")
    return F.when(valid, F.make_timestamp(*parts, seconds, F.lit(zone)))


def to_utc(ts: ColumnOrName, zone: str = "GMT") -> Column:
    """Shift a wall-clock timestamp read in ``zone`` to UTC."""
    return F.to_utc_timestamp(_col(ts), zone)


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Whole seconds since the epoch."""
    return F.unix_seconds(_col(ts))


def epoch_millis(ts: ColumnOrName) -> Column:
    """Whole seconds x 1000: fractions of a second are dropped first."""
    return F.unix_seconds(_col(ts)) * F.lit(1000)


def utc_day(ts: ColumnOrName) -> Column:
    """The UTC day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
