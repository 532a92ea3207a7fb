"""Wire-time expressions.

On the wire a time is the wall clock as ``dd/MM/yyyy HH:mm:ss`` with no zone.
Decoded times are ``timestamp_ntz`` values, so no session zone ever shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire format of message times: day first, 24-hour clock, whole seconds.
WIRE_FORMAT = "dd/MM/yyyy HH:mm:ss"

# Exactly two-digit day, month, hour, minute and second fields and a four-digit year.
WIRE_PATTERN = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:[0-5]\d\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wire_time(text) -> Column:
    """String in wire format to ``timestamp_ntz``; null unless the text has the
    exact shape and names a real calendar instant (no 31 February, no hour 24, no
    second 60)."""
    s = _col(text)

    def part(pos: int, length: int) -> Column:
        return F.substring(s, pos, length).try_cast("int")

    year = part(7, 4)
    built = F.try_make_timestamp_ntz(year, part(4, 2), part(1, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(s.rlike(WIRE_PATTERN) & (year >= 1), built)


def format_wire_time(ts) -> Column:
    """Timestamp to the wire format, dropping sub-seconds."""
    return F.date_format(_col(ts), WIRE_FORMAT)


def absolute_time(seconds, start) -> Column:
    """``start`` plus a whole number of seconds."""
    return F.timestamp_add("SECOND", _col(seconds), _col(start))


def elapsed_seconds(ts, epoch) -> Column:
    """Whole seconds from ``epoch`` to ``ts``; negative before the epoch."""
    return F.timestamp_diff("SECOND", _col(epoch), _col(ts))


def shift_zone(ts, zone: str | None) -> Column:
    """Re-express a UTC wall clock in ``zone``; no shift when ``zone`` is None."""
    if zone is None:
        return _col(ts)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts))


def minute_of(ts) -> Column:
    """A wall-clock ``timestamp_ntz`` truncated to the minute.

    Built from the value's own fields, so no session zone is involved and the
    result stays ``timestamp_ntz`` (``date_trunc`` returns a zoned timestamp)."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.lit(0))


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal of a ``datetime`` or ISO text. The text form keeps
    the zones of the session and of this machine out of it."""
    return F.lit(value if isinstance(value, str) else value.isoformat(sep=" ")).cast("timestamp_ntz")
