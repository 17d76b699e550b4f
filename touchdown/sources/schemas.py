"""Declared schemas of the source tables.

Types are fixed here rather than inferred: runway labels such as ``04``
stay text, and timestamps are timezone-naive values that hold UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, D, B = T.StringType(), T.TimestampNTZType(), T.DoubleType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AIRPORT_SETTINGS = _schema(
    ("airport_icao", S), ("airport_iata", S), ("tz_name", S),
    ("known_runways", T.ArrayType(S)), ("surface_surveillance_available", B),
)

AIRCRAFT_CLASSES = _schema(("aircraft_type", S), ("category", S))

FLIGHT_SUMMARY = _schema(
    ("gufi", S), ("aircraft_engine_class", S), ("aircraft_type", S), ("major_carrier", S),
    ("carrier", S), ("flight_type", S), ("international", B), ("arrival_aerodrome_icao_name", S),
    ("arrival_stand_actual", S), ("arrival_stand_user", S), ("arrival_stand_airline", S),
    ("arrival_runway_actual", S), ("arrival_runway_user", S), ("arrival_runway_assigned", S),
    ("arrival_runway_airline", S), ("departure_runway_actual", S), ("departure_runway_user", S),
    ("departure_runway_assigned", S), ("departure_runway_airline", S),
    ("arrival_stand_actual_time", TS), ("arrival_stand_airline_time", TS),
    ("arrival_stand_initial_time", TS), ("arrival_movement_area_actual_time", TS),
    ("arrival_runway_actual_time", TS), ("arrival_runway_scheduled_time", TS),
    ("departure_stand_actual_time", TS), ("departure_stand_airline_time", TS),
    ("departure_stand_initial_time", TS), ("departure_movement_area_actual_time", TS),
    ("departure_runway_actual_time", TS), ("departure_runway_scheduled_time", TS),
    ("estimated_departure_clearance_time", TS), ("departure_runway_metered_time_value", TS),
    ("sensitive_data", B), ("cancelled", B),
)

RUNWAY_DETECTIONS = _schema(
    ("gufi", S), ("arrival_aerodrome_iata_name", S), ("arrival_runway_actual", S),
    ("arrival_runway_actual_time", TS), ("distance_from_runway", D), ("points_on_runway", B),
)

FLIGHT_MESSAGES = _schema(
    ("gufi", S), ("timestamp", TS), ("arrival_aerodrome_icao_name", S), ("last_update_source", S),
    ("position_latitude", D), ("position_longitude", D), ("arrival_runway_estimated_time", TS),
    ("arrival_runway_actual_time", TS), ("arrival_stand_airline_time", TS),
    ("departure_stand_airline_time", TS), ("route_text", S), ("fix_list_values", T.ArrayType(S)),
)

POSITION_REPORTS = _schema(
    ("gufi", S), ("timestamp", TS), ("position_timestamp", TS), ("last_update_source", S),
    ("position_altitude", D), ("position_latitude", D), ("position_longitude", D),
    ("position_speed", D), ("position_heading", D),
)

TBFM_MESSAGES = _schema(
    ("gufi", S), ("timestamp", TS), ("arrival_meter_fix", S), ("arrival_runway", S),
    ("arrival_stream_class", S), ("arrival_runway_sta", TS), ("arrival_runway_eta", TS),
    ("sync_message", B),
)

TFM_TRACK_MESSAGES = _schema(
    ("gufi", S), ("timestamp", TS), ("last_tfm_position_timestamp", TS),
    ("last_tfm_position_altitude", D), ("last_tfm_position_heading", D),
    ("last_tfm_position_latitude", D), ("last_tfm_position_longitude", D),
    ("last_tfm_position_speed", D),
)

DATIS_MESSAGES = _schema(
    ("airport_id", S), ("start_time", TS), ("datis_time", TS), ("arrival_runways", S),
    ("departure_runways", S), ("weather_report", S),
)

RUNWAY_MODEL_INPUTS = _schema(
    ("gufi", S), ("timestamp", TS), ("lookahead", D), ("arrival_runway_actual", S),
    ("arrival_runway_tbfm", S), ("arrival_meter_fix_tbfm", S), ("aircraft_type", S),
    ("seconds_since_time_first_tracked", D),
)

#: Every source table by name.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "airport_settings": AIRPORT_SETTINGS,
    "aircraft_classes": AIRCRAFT_CLASSES,
    "flight_summary": FLIGHT_SUMMARY,
    "runway_detections": RUNWAY_DETECTIONS,
    "flight_messages": FLIGHT_MESSAGES,
    "position_reports": POSITION_REPORTS,
    "tbfm_messages": TBFM_MESSAGES,
    "tfm_track_messages": TFM_TRACK_MESSAGES,
    "datis_messages": DATIS_MESSAGES,
    "runway_model_inputs": RUNWAY_MODEL_INPUTS,
}
