-- Summary rows left-joined with detections, clashing columns suffixed.
WITH summary_x AS (
  SELECT gufi, aircraft_engine_class, aircraft_type, major_carrier, carrier, flight_type, international,
         arrival_aerodrome_icao_name,
         COALESCE(arrival_stand_actual, arrival_stand_user, arrival_stand_airline) AS arrival_stand_actual,
         COALESCE(arrival_stand_actual_time, arrival_stand_airline_time) AS arrival_stand_actual_time,
         arrival_stand_initial_time, arrival_movement_area_actual_time,
         COALESCE(arrival_runway_actual, arrival_runway_user, arrival_runway_assigned, arrival_runway_airline) AS arrival_runway_actual,
         arrival_runway_actual_time, arrival_runway_scheduled_time,
         COALESCE(departure_stand_actual_time, departure_stand_airline_time) AS departure_stand_actual_time,
         departure_stand_initial_time, departure_movement_area_actual_time,
         COALESCE(departure_runway_actual, departure_runway_user, departure_runway_assigned, departure_runway_airline) AS departure_runway_actual,
         departure_runway_actual_time, departure_runway_scheduled_time, estimated_departure_clearance_time,
         departure_runway_metered_time_value,
         (date_diff('microsecond', departure_runway_scheduled_time, departure_runway_actual_time) / 1e6) AS actual_departure_runway_delay_vs_schedule,
         (date_diff('microsecond', estimated_departure_clearance_time, departure_runway_actual_time) / 1e6) AS actual_departure_runway_EDCT_compliance,
         (date_diff('microsecond', departure_runway_metered_time_value, departure_runway_actual_time) / 1e6) AS actual_departure_runway_APREQ_compliance
  FROM flight_summary
  WHERE arrival_aerodrome_icao_name = 'KQRA'
    AND arrival_runway_actual_time BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00'
    AND cancelled IS NULL
    AND sensitive_data IS NOT TRUE
),
settings AS (
  SELECT airport_iata, tz_name, surface_surveillance_available AS surv, known_runways
  FROM airport_settings WHERE airport_icao = 'KQRA'
),
truth_x AS (
  SELECT d.gufi, d.arrival_runway_actual_time, d.arrival_runway_actual, d.distance_from_runway, d.points_on_runway
  FROM runway_detections d, settings s
  WHERE d.arrival_aerodrome_iata_name = s.airport_iata
    AND d.arrival_runway_actual_time BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00'
    AND d.points_on_runway = s.surv
)
SELECT s.gufi, s.arrival_runway_actual_time AS arrival_runway_actual_time_MFS, s.arrival_runway_actual AS arrival_runway_actual_MFS,
       t.arrival_runway_actual_time AS arrival_runway_actual_time_via_surveillance,
       t.arrival_runway_actual AS arrival_runway_actual_via_surveillance, t.distance_from_runway, t.points_on_runway,
       s.departure_runway_actual_time, s.aircraft_type
FROM summary_x s LEFT JOIN truth_x t ON s.gufi = t.gufi
