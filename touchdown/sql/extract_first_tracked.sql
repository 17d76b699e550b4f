-- First TFM/TMA position message per flight.
WITH first_tracked_x AS (
  SELECT gufi, min(timestamp) AS time_first_tracked
  FROM flight_messages
  WHERE timestamp BETWEEN TIMESTAMP '2024-02-29 12:00:00' AND TIMESTAMP '2024-04-01 00:00:00'
    AND arrival_aerodrome_icao_name = 'KQRA'
    AND position_latitude IS NOT NULL
    AND last_update_source IN ('TFM', 'TMA')
  GROUP BY gufi
)
SELECT * FROM first_tracked_x
