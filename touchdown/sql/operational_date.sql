-- Operational date of each reported landing at a configured airport.
SELECT DISTINCT f.gufi, f.arrival_aerodrome_icao_name, f.arrival_runway_actual_time,
       (timezone(s.tz_name, timezone('UTC', f.arrival_runway_actual_time)) - INTERVAL 4 HOUR)::DATE AS operational_date
FROM flight_summary f JOIN airport_settings s ON f.arrival_aerodrome_icao_name = s.airport_icao
WHERE f.arrival_runway_actual_time IS NOT NULL
