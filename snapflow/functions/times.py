"""Time functions.

Source times arrive as text in two shapes: ``yyyy-MM-dd HH:mm:ss`` with no zone, which means
UTC, and ISO-8601 with ``T``, optional fraction and ``Z`` or an offset such as ``-03:00``.
Every other text (``0000-00-00 00:00:00``, ``dd/MM/yyyy``, blanks, empty) is null. Both
patterns carry their zone, so the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted source time layouts: plain UTC wall time, and ISO-8601 with a zone.
PLAIN_LAYOUT = "yyyy-MM-dd HH:mm:ssXXX"
PLAIN_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"
DATE_LAYOUT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_plain_time(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC; anything else is null."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit("Z")), F.lit(PLAIN_LAYOUT))


def parse_time(c: Column | str) -> Column:
    """Text time to an instant: plain UTC wall time or ISO-8601 with ``Z``/offset, else null.

    A pattern check and a cast take a third of the time of trying two layouts in turn.
    """
    c = _col(c)
    return (F.when(c.rlike(PLAIN_TIME), F.concat(c, F.lit("Z")).try_cast("timestamp"))
            .when(c.rlike(ISO_TIME), c.try_cast("timestamp")))


def parse_date(c: Column | str) -> Column:
    """Text that is exactly ``yyyy-MM-dd`` and a real calendar date, else null."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, DATE_LAYOUT))


def utc_date(c: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))


def local_date(c: Column | str, offset_hours: int) -> Column:
    """Calendar date of an instant at a fixed UTC offset, with no daylight saving."""
    shifted = F.to_utc_timestamp(_col(c), F.current_timezone()) + F.make_dt_interval(hours=F.lit(offset_hours))
    return F.to_date(shifted)


def utc_month(c: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(c), "month")


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in hours as a double; negative when ``later`` is earlier."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def truncate_millis(c: Column | str) -> Column:
    """An instant cut to whole milliseconds."""
    return F.timestamp_millis(F.unix_millis(_col(c)))
