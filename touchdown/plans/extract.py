"""Extraction of one airport's records and feeds for a date range.

Every bound is inclusive.  Update feeds read from ``lookback_hours`` before
the start, so that the state at the first tick is known; flight records,
detections, landing positions and stand times do not.  Each function is a
lazy filter/projection of a source table; the range predicates reach the
Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.functions.time import epoch_micros, seconds_between
from touchdown.plans.config import Airport, RunConfig
from touchdown.sources.scan import in_window

#: Columns of the flight summary extract, in output order.
FLIGHT_SUMMARY_COLUMNS = (
    "gufi", "aircraft_engine_class", "aircraft_type", "major_carrier", "carrier", "flight_type",
    "international", "arrival_aerodrome_icao_name", "arrival_stand_actual", "arrival_stand_actual_time",
    "arrival_stand_initial_time", "arrival_movement_area_actual_time", "arrival_runway_actual",
    "arrival_runway_actual_time", "arrival_runway_scheduled_time", "departure_stand_actual_time",
    "departure_stand_initial_time", "departure_movement_area_actual_time", "departure_runway_actual",
    "departure_runway_actual_time", "departure_runway_scheduled_time", "estimated_departure_clearance_time",
    "departure_runway_metered_time_value", "actual_departure_runway_delay_vs_schedule",
    "actual_departure_runway_EDCT_compliance", "actual_departure_runway_APREQ_compliance",
)


def flight_summary(summary: DataFrame, cfg: RunConfig) -> DataFrame:
    """Flights that landed at the airport in range, not cancelled, not marked sensitive.

    ``cancelled`` must be null (false is dropped too); ``sensitive_data``
    must not be true (null is kept).  Stand, runway and time fields take the
    first non-null value in priority order; three departure durations are
    added in fractional seconds.  Repeated rows stay.
    """
    kept = summary.where(
        (F.col("arrival_aerodrome_icao_name") == cfg.airport)
        & in_window("arrival_runway_actual_time", cfg.start, cfg.end)
        & F.col("cancelled").isNull()
        & ~F.col("sensitive_data").eqNullSafe(True))
    dep = F.col("departure_runway_actual_time")
    derived = {
        "arrival_stand_actual": F.coalesce("arrival_stand_actual", "arrival_stand_user", "arrival_stand_airline"),
        "arrival_stand_actual_time": F.coalesce("arrival_stand_actual_time", "arrival_stand_airline_time"),
        "arrival_runway_actual": F.coalesce("arrival_runway_actual", "arrival_runway_user",
                                            "arrival_runway_assigned", "arrival_runway_airline"),
        "departure_runway_actual": F.coalesce("departure_runway_actual", "departure_runway_user",
                                              "departure_runway_assigned", "departure_runway_airline"),
        "departure_stand_actual_time": F.coalesce("departure_stand_actual_time", "departure_stand_airline_time"),
        "actual_departure_runway_delay_vs_schedule": seconds_between("departure_runway_scheduled_time", dep),
        "actual_departure_runway_EDCT_compliance": seconds_between("estimated_departure_clearance_time", dep),
        "actual_departure_runway_APREQ_compliance": seconds_between("departure_runway_metered_time_value", dep),
    }
    return kept.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in FLIGHT_SUMMARY_COLUMNS])


def runway_truth(detections: DataFrame, airport: Airport, cfg: RunConfig) -> DataFrame:
    """Surveillance-detected landings at the airport in range.

    ``points_on_runway`` must equal the airport's surveillance flag; a null
    flag never matches.  Several detections per flight stay.
    """
    return detections.where(
        (F.col("arrival_aerodrome_iata_name") == airport.iata)
        & in_window("arrival_runway_actual_time", cfg.start, cfg.end)
        & (F.col("points_on_runway") == F.lit(airport.surface_surveillance))
    ).select("gufi", "arrival_runway_actual_time", "arrival_runway_actual", "distance_from_runway",
             "points_on_runway")


def first_tracked(messages: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per flight bound for the airport, the earliest TFM or TMA message with a position.

    A per-key minimum, so reading in chunks and taking the minimum again
    gives the same result; it aggregates partially before the shuffle.
    """
    return (messages.where(
        in_window("timestamp", cfg.start, cfg.end, cfg.lookback_hours)
        & (F.col("arrival_aerodrome_icao_name") == cfg.airport)
        & F.col("position_latitude").isNotNull()
        & F.col("last_update_source").isin("TFM", "TMA"))
        .groupBy("gufi").agg(F.min("timestamp").alias("time_first_tracked")))


def landing_position(messages: DataFrame, positions: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per flight, the position nearest the surface-reported landing, strictly within the band.

    A band join written as an equi-join on ``(gufi, time bucket)``: each
    landing report looks at the three buckets of width ``band`` that can
    hold a position within the band, so no key ever pairs all its rows.
    Landing reports are first reduced to the earliest message per reported
    time.  The best pair per flight is a ``min`` of a struct ordered by
    absolute difference, position source, message time and receipt time.
    """
    band = float(cfg.landing_band_seconds)
    f = (messages.where(
        in_window("timestamp", cfg.start, cfg.end)
        & (F.col("arrival_aerodrome_icao_name") == cfg.airport)
        & (F.col("last_update_source") == "SMES")
        & F.col("arrival_runway_actual_time").isNotNull())
        .groupBy("gufi", "arrival_runway_actual_time").agg(F.min("timestamp").alias("f_ts")))
    f_sec = epoch_micros("arrival_runway_actual_time").cast("double") / F.lit(1e6)
    f = f.select("*", F.explode(F.sequence(F.floor((f_sec - band) / band), F.floor((f_sec + band) / band)))
                 .alias("bucket"))
    p = positions.where(
        in_window("timestamp", cfg.start, cfg.end)
        & F.col("position_latitude").isNotNull() & F.col("position_longitude").isNotNull()
        & F.col("position_timestamp").isNotNull())
    p_sec = epoch_micros("position_timestamp").cast("double") / F.lit(1e6)
    p = p.select("gufi", F.floor(p_sec / band).alias("bucket"), F.col("timestamp").alias("p_ts"),
                 "position_timestamp", "position_altitude", "position_latitude", "position_longitude",
                 F.col("last_update_source").alias("position_source"), "position_speed", "position_heading")
    pairs = f.join(p, ["gufi", "bucket"], "inner")
    diff = F.abs(seconds_between("position_timestamp", "arrival_runway_actual_time"))
    pairs = pairs.where(diff < F.lit(band))
    best = F.min(F.struct(
        diff.alias("d"), F.col("position_source").alias("src"), F.col("f_ts").alias("fts"),
        F.col("p_ts").alias("pts"), F.col("arrival_runway_actual_time").alias("art"),
        "position_timestamp", "position_altitude", "position_latitude", "position_longitude",
        "position_speed", "position_heading"))
    out = pairs.groupBy("gufi").agg(best.alias("b"))
    return out.select(
        "gufi", F.col("b.fts").alias("timestamp"), F.col("b.art").alias("arrival_runway_actual_time"),
        F.col("b.position_timestamp").alias("position_timestamp"),
        F.col("b.position_altitude").alias("position_altitude"),
        F.col("b.position_latitude").alias("position_latitude"),
        F.col("b.position_longitude").alias("position_longitude"),
        F.col("b.src").alias("position_source"),
        F.col("b.position_speed").alias("position_speed"),
        F.col("b.position_heading").alias("position_heading"))


def tfms_eta_updates(messages: DataFrame, cfg: RunConfig) -> DataFrame:
    """Non-null TFM arrival estimates for flights bound for the airport, renamed ``tfms_eta``."""
    return messages.where(
        in_window("timestamp", cfg.start, cfg.end, cfg.lookback_hours)
        & (F.col("arrival_aerodrome_icao_name") == cfg.airport)
        & (F.col("last_update_source") == "TFM")
        & F.col("arrival_runway_estimated_time").isNotNull()
    ).select("gufi", "timestamp", F.col("arrival_runway_estimated_time").alias("tfms_eta"))


def _bound_for(summary: DataFrame, cfg: RunConfig) -> DataFrame:
    return summary.where(F.col("arrival_aerodrome_icao_name") == cfg.airport).select("gufi")


def tbfm_updates(tbfm: DataFrame, summary: DataFrame, cfg: RunConfig) -> DataFrame:
    """Non-sync metering updates of flights summarised as bound for the airport.

    A semi join: each update appears once however many summary rows match.
    """
    kept = tbfm.where(in_window("timestamp", cfg.start, cfg.end, cfg.lookback_hours)
                      & (F.col("sync_message") == F.lit(False)))
    return kept.join(_bound_for(summary, cfg), "gufi", "left_semi").select(
        "gufi", "timestamp", "arrival_meter_fix", "arrival_runway", "arrival_runway_sta",
        "arrival_runway_eta", "arrival_stream_class")


def track_updates(track: DataFrame, summary: DataFrame, cfg: RunConfig) -> DataFrame:
    """Track updates of flights summarised as bound for the airport (semi join)."""
    kept = track.where(in_window("timestamp", cfg.start, cfg.end, cfg.lookback_hours))
    return kept.join(_bound_for(summary, cfg), "gufi", "left_semi").select(
        "gufi", "last_tfm_position_timestamp", "last_tfm_position_altitude", "last_tfm_position_heading",
        "last_tfm_position_latitude", "last_tfm_position_longitude", "last_tfm_position_speed", "timestamp")


def _first_future(value: str) -> F.Column:
    cond = F.col(value).isNotNull() & (F.col(value) > F.col("timestamp"))
    return F.min(F.when(cond, F.struct(F.col("timestamp").alias("t"), F.col(value).alias("v"))))


def stand_scheduled_times(messages: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per flight, the first message whose airline stand time still lay in the future.

    Arrival and departure sides are two conditional minima in one grouping;
    a flight with either side is kept (the same rows as a full outer join).
    """
    kept = messages.where(in_window("timestamp", cfg.start, cfg.end)
                          & (F.col("arrival_aerodrome_icao_name") == cfg.airport))
    out = (kept.groupBy("gufi")
           .agg(_first_future("departure_stand_airline_time").alias("d"),
                _first_future("arrival_stand_airline_time").alias("a"))
           .where(F.col("d").isNotNull() | F.col("a").isNotNull()))
    return out.select("gufi", F.col("d.t").alias("departure_stand_scheduled_time_timestamp"),
                      F.col("d.v").alias("departure_stand_scheduled_time"),
                      F.col("a.t").alias("arrival_stand_scheduled_time_timestamp"),
                      F.col("a.v").alias("arrival_stand_scheduled_time"))


def earliest_stand_times(messages: DataFrame, cfg: RunConfig, keep_departure_only: bool = True) -> DataFrame:
    """Per flight, the earliest-reported non-null airline arrival and departure stand times.

    ``keep_departure_only=False`` keeps only flights with an arrival side.
    """
    kept = messages.where(in_window("timestamp", cfg.start, cfg.end)
                          & (F.col("arrival_aerodrome_icao_name") == cfg.airport))

    def first(value):
        return F.min(F.when(F.col(value).isNotNull(),
                            F.struct(F.col("timestamp").alias("t"), F.col(value).alias("v"))))

    out = kept.groupBy("gufi").agg(first("arrival_stand_airline_time").alias("a"),
                                   first("departure_stand_airline_time").alias("d"))
    cond = F.col("a").isNotNull() | F.col("d").isNotNull() if keep_departure_only else F.col("a").isNotNull()
    return out.where(cond).select(
        "gufi", F.col("a.t").alias("arrival_reported_at"), F.col("a.v").alias("arrival_stand_airline_time"),
        F.col("d.t").alias("departure_reported_at"), F.col("d.v").alias("departure_stand_airline_time"))


def airport_configs(datis: DataFrame, cfg: RunConfig) -> DataFrame:
    """Runway configuration and weather broadcasts in force from within the range.

    ``start_time`` must lie in the range and ``datis_time`` within a day of
    it; a null issue time is dropped.  Text is copied unchanged.
    """
    day = _dt.timedelta(hours=24)
    lo, hi = cfg.start - day, cfg.end + day
    return datis.where(
        (F.col("airport_id") == cfg.airport)
        & in_window("start_time", cfg.start, cfg.end)
        & in_window("datis_time", lo, hi)
    ).select("airport_id", F.col("start_time").alias("timestamp"), "arrival_runways", "departure_runways",
             "weather_report")


def route_updates(messages: DataFrame, cfg: RunConfig) -> DataFrame:
    """Filed route text and fix lists of flights bound for the airport (text not parsed)."""
    return messages.where(
        in_window("timestamp", cfg.start, cfg.end)
        & (F.col("arrival_aerodrome_icao_name") == cfg.airport)
        & F.col("route_text").isNotNull()
    ).select("gufi", "timestamp", "route_text", "fix_list_values")
