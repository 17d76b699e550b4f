-- Surveillance landings matching the airport's points flag.
WITH settings AS (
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
SELECT * FROM truth_x
