"""Conversions between zone-less timestamps and instants, independent of the session zone.

Structured Streaming needs an instant (``TIMESTAMP``) as event time, while the tables hold
wall-clock values (``TIMESTAMP_NTZ``). A wall-clock value maps to the instant with the
same digits in UTC and back. Differences between wall-clock values are taken the same way,
so a daylight-saving change in the session's zone never adds or removes an hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def ntz_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock value, read as UTC."""
    instant = F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.date_part(F.lit("SECOND"), c), F.lit("UTC")
    )
    return F.unix_micros(instant)


def ntz_to_instant(c: Column) -> Column:
    """The instant whose UTC digits equal the wall-clock value."""
    return F.timestamp_micros(ntz_micros(c))


def instant_to_ntz(c: Column) -> Column:
    """The wall-clock value with the instant's UTC digits."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit(_EPOCH).cast("timestamp_ntz"))


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours, as a double, for wall-clock values."""
    return (ntz_micros(end) - ntz_micros(start)) / F.lit(3.6e9)
