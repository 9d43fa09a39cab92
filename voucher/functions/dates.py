"""Collecting dates as UTC instants."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy[-MM[-dd]][THH[:mm[:ss[.fraction]]][Z|+HH:MM|-HH:MM]] with exact digit counts.
ISO_PATTERN = (
    r"^([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2}))?)?"
    r"(?:T([0-9]{2})(?::([0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)
# An optionally signed integer read as epoch milliseconds.
EPOCH_MILLIS_PATTERN = r"^[+-]?[0-9]+$"
# Largest magnitude of epoch milliseconds that still fits a microsecond timestamp.
_MAX_MILLIS = 9_223_372_036_854_775


def iso_parts(c: Column) -> Column:
    """Struct of the eight ISO groups of a date text; null when not ISO shaped."""
    groups = [F.regexp_extract(c, ISO_PATTERN, i).alias(f"g{i}") for i in range(1, 9)]
    return F.when(c.rlike(ISO_PATTERN), F.struct(*groups))


def _num(g: Column, default: int) -> Column:
    return F.when(g == F.lit(""), F.lit(default)).otherwise(g.cast("int"))


def instant_from_parts(c: Column, parts: Column) -> Column:
    """The instant of an ISO-shaped text given iso_parts(c), else epoch millis.

    Missing parts take their first value (1998 -> 1998-01-01T00:00Z); an
    offset is honoured; every field must be a valid calendar or clock value.
    An optionally signed integer that is not ISO shaped is epoch milliseconds.
    Anything else, including a space instead of 'T', unpadded fields and
    impossible days, gives null.
    """
    year, month, day = _num(parts["g1"], 0), _num(parts["g2"], 1), _num(parts["g3"], 1)
    hour, minute, second = _num(parts["g4"], 0), _num(parts["g5"], 0), _num(parts["g6"], 0)
    frac = parts["g7"]
    micros = F.when(frac == F.lit(""), F.lit("0")).otherwise(F.substring(F.concat(frac, F.lit("000000")), 2, 6))
    seconds = (second.cast("decimal(16,6)") + micros.cast("decimal(16,6)") / F.lit(1_000_000)).cast("decimal(16,6)")
    zone = parts["g8"]
    tz = F.when((zone == F.lit("")) | (zone == F.lit("Z")), F.lit("UTC")).otherwise(zone)
    offset_ok = (zone == F.lit("")) | (zone == F.lit("Z")) | (
        (F.substring(zone, 2, 2).cast("int") <= 23) & (F.substring(zone, 5, 2).cast("int") <= 59)
    )
    clock_ok = (hour <= 23) & (minute <= 59) & (second <= 59)
    iso = F.when(clock_ok & offset_ok, F.try_make_timestamp(year, month, day, hour, minute, seconds, tz))
    millis = F.when(c.rlike(EPOCH_MILLIS_PATTERN), c.try_cast("bigint"))
    epoch = F.when(millis.between(-_MAX_MILLIS, _MAX_MILLIS), F.timestamp_millis(millis))
    return F.when(parts.isNotNull(), iso).otherwise(epoch)


def parse_instant(c: Column) -> Column:
    """One-expression form of instant_from_parts for a single column."""
    return instant_from_parts(c, iso_parts(c))


def is_full_date(c: Column) -> Column:
    """Whether a date text names a day: it starts with a full ISO date, or is epoch milliseconds."""
    return c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}") | (c.rlike(EPOCH_MILLIS_PATTERN) & ~c.rlike("^[0-9]{4}$"))


def utc_year(ts: Column) -> Column:
    """Calendar year of an instant in UTC, whatever the session time zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.year(wall)


def utc_instant(text: str) -> Column:
    """Literal timestamp for an ISO-8601 instant such as 1990-01-01T00:00:00Z."""
    value = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value.astimezone(timezone.utc))
