-- Position nearest the surface-reported landing, strictly within 10 s.
WITH landing_pairs AS (
  SELECT f.gufi, f.timestamp AS f_ts, f.arrival_runway_actual_time, p.timestamp AS p_ts, p.position_timestamp,
         p.position_altitude, p.position_latitude, p.position_longitude, p.last_update_source AS position_source,
         p.position_speed, p.position_heading,
         abs(date_diff('microsecond', p.position_timestamp, f.arrival_runway_actual_time)) AS d
  FROM flight_messages f JOIN position_reports p ON f.gufi = p.gufi
  WHERE f.timestamp BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00' AND p.timestamp BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00'
    AND f.arrival_aerodrome_icao_name = 'KQRA' AND f.last_update_source = 'SMES'
    AND f.arrival_runway_actual_time IS NOT NULL
    AND p.position_latitude IS NOT NULL AND p.position_longitude IS NOT NULL
    AND abs(date_diff('microsecond', p.position_timestamp, f.arrival_runway_actual_time)) < 10000000
),
landing_x AS (
  SELECT gufi, f_ts AS timestamp, arrival_runway_actual_time, position_timestamp, position_altitude,
         position_latitude, position_longitude, position_source, position_speed, position_heading
  FROM (SELECT *, row_number() OVER (PARTITION BY gufi ORDER BY d, position_source, f_ts, p_ts) AS rn
        FROM landing_pairs)
  WHERE rn = 1
)
SELECT * FROM landing_x
