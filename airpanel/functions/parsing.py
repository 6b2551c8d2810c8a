"""Strict, zone-free parsing of feed text into typed columns.

Times are parsed by shape and calendar validity instead of a locale-aware
parser: the text must match the layout exactly (no trimming), and the parts
must form a real calendar time. The result is a ``timestamp_ntz`` built from
the parts, so the session time zone never shifts a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
DATE_MINUTE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})\z"

# A number: optional sign, digits with an optional decimal part, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"


# Character positions (1-based start, length) of year, month, day, hour, minute and second in the
# fixed-width layouts; the pattern check guarantees digits there, so substrings suffice.
_POSITIONS = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]


def _part(text: Column, idx: int) -> Column:
    start, length = _POSITIONS[idx]
    return F.substring(text, start, length).try_cast("int")


def _from_parts(text: Column, pattern: str, n_parts: int) -> Column:
    y, mo, d = (_part(text, i) for i in (0, 1, 2))
    h = _part(text, 3) if n_parts >= 4 else F.lit(0)
    mi = _part(text, 4) if n_parts >= 5 else F.lit(0)
    s = _part(text, 5) if n_parts >= 6 else F.lit(0)
    # make_timestamp rolls a second of 60 into the next minute; the feeds do not.
    valid_sec = s < 60
    ts = F.try_make_timestamp_ntz(y, mo, d, h, mi, s.cast("decimal(8,6)"))
    return F.when(text.rlike(pattern) & valid_sec, ts)


def strict_datetime(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as written, else null."""
    return _from_parts(text, DATETIME_PATTERN, 6)


def strict_date(text: Column) -> Column:
    """``yyyy-MM-dd`` as written, at midnight, else null."""
    return _from_parts(text, DATE_PATTERN, 3)


def strict_date_minute(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` as written, else null."""
    return _from_parts(text, DATE_MINUTE_PATTERN, 5)


def nan_to_null(c: Column) -> Column:
    """A double with NaN turned into null."""
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def numeric_text(text: Column) -> Column:
    """Text to double: surrounding spaces ignored; anything but a plain number is null."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
