-- TFM arrival estimates with a 12 h lookback.
WITH tfms_x AS (
  SELECT gufi, timestamp, arrival_runway_estimated_time AS tfms_eta
  FROM flight_messages
  WHERE timestamp BETWEEN TIMESTAMP '2024-02-29 12:00:00' AND TIMESTAMP '2024-04-01 00:00:00' AND arrival_aerodrome_icao_name = 'KQRA'
    AND last_update_source = 'TFM' AND arrival_runway_estimated_time IS NOT NULL
)
SELECT * FROM tfms_x
