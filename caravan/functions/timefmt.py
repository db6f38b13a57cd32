"""Time expressions. The feeds' local wall time is UTC+3 all year (no daylight saving).

Conversions are plain arithmetic on zone-less timestamps, so they do not depend on the
session time zone and have no daylight-saving gaps or repeats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caravan.functions.numeric import col_

# Offset of the feeds' local wall time from UTC, in hours.
LOCAL_UTC_OFFSET_HOURS = 3

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def instant_to_local(c: Column | str, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """An instant (``timestamp``) as local wall time (``timestamp_ntz``) at a fixed offset."""
    micros = F.unix_micros(col_(c)) + F.lit(offset_hours * 3_600_000_000)
    return _ntz_from_micros(micros)


def _ntz_from_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def local_to_instant(c: Column | str, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Local wall time (``timestamp_ntz``) at a fixed offset as an instant (``timestamp``)."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), col_(c)) - F.lit(
        offset_hours * 3_600_000_000)
    return F.timestamp_micros(micros)


def iso_utc_to_local(text: Column | str, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """An ISO-8601 time with a zone (``2025-02-27T10:00:00Z``) as local wall time; null when
    the text is not a time."""
    return instant_to_local(F.try_to_timestamp(col_(text)), offset_hours)


def iso_local(text: Column | str) -> Column:
    """An ISO-8601 wall time without zone (``2025-01-30T00:00``, seconds optional) as
    ``timestamp_ntz``; null when the text is not a time."""
    return col_(text).try_cast("timestamp_ntz")


def date_label(c: Column | str) -> Column:
    """The ``YYYY-MM-DD`` partition label of a date or wall time."""
    return F.date_format(F.to_date(col_(c)), "yyyy-MM-dd")


def partition_path(c: Column | str, column: str = "date") -> Column:
    """The folder name of a date partition, such as ``date=2025-01-05``."""
    return F.concat(F.lit(f"{column}="), date_label(c))
