"""Time arithmetic on timezone-naive timestamps that hold UTC."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = _dt.datetime(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional seconds; null when either side is null."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1e6)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _col(ts))


def add_seconds(ts: Column | str, seconds: Column | str) -> Column:
    """``ts`` plus fractional seconds, rounded to the microsecond, halves away from zero."""
    micros = F.round(_col(seconds) * F.lit(1e6)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, _col(ts))


def operational_date(ts: Column | str, tz_name: Column | str, day_start_hour: int = 4) -> Column:
    """Local date at the airport, where the day starts at ``day_start_hour`` local time.

    ``tz_name`` is an IANA zone name as text, or a Column holding one per row.

    The hours are subtracted on the local wall clock, after the conversion,
    so both daylight-saving changes fall on the right day.
    """
    tz = F.lit(tz_name) if isinstance(tz_name, str) else tz_name
    local = F.convert_timezone(F.lit("UTC"), tz, _col(ts).cast("timestamp_ntz"))
    return F.to_date(F.timestamp_add("HOUR", F.lit(-day_start_hour), local))


def as_timestamp(value) -> _dt.datetime:
    """A run bound as a datetime; a date means its midnight."""
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def ts_lit(value) -> Column:
    """A literal timestamp without zone."""
    return F.lit(as_timestamp(value)).cast("timestamp_ntz")
