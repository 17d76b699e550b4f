"""Run parameters and airport settings."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Airport:
    """One airport's settings: codes, zone, runway list and surveillance flag."""

    icao: str
    iata: str
    tz_name: str
    known_runways: tuple[str, ...]
    surface_surveillance: bool


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one run over one airport and date range.

    Defaults are the shipped settings: 30 s ticks, 2 % tick sample, 30 % of
    operational days held out, seed 1234, 600 s agreement limits.
    """

    airport: str = "KQRA"
    start: _dt.datetime = _dt.datetime(2024, 3, 1)
    end: _dt.datetime = _dt.datetime(2024, 4, 1)
    #: Names the run's stored state: batches and streams resume under the same id.
    run_id: str | None = None
    lookback_hours: float = 12.0
    chunk_days: float = 1.0
    tick_seconds: float = 30.0
    sample_fraction: float = 0.02
    seed: int = 1234
    test_size: float = 0.3
    day_start_hour: int = 4
    max_arrival_time_difference_seconds: float = 600.0
    max_at_landing_time_difference_seconds: float = 600.0
    landing_band_seconds: float = 10.0
    lookahead_tolerance_seconds: float = 120.0
    label_min: float = -60.0
    label_max: float = 36000.0
    best_time_precedence: tuple[str, ...] = ("sta", "eta", "tfms")
    asof_bucket_seconds: float = 3600.0
    extra: dict = field(default_factory=dict, compare=False)

    def with_(self, **kw) -> "RunConfig":
        return replace(self, **kw)


def airport_settings(settings: DataFrame, icao: str) -> Airport:
    """Look up one airport's row (the table holds one row per airport)."""
    rows = settings.where(F.col("airport_icao") == icao).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"airport {icao!r} has {len(rows)} settings rows; expected one")
    r = rows[0]
    return Airport(r.airport_icao, r.airport_iata, r.tz_name, tuple(r.known_runways or ()),
                   bool(r.surface_surveillance_available))
