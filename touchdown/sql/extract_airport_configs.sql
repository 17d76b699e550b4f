-- Configuration broadcasts in force from within the range.
WITH configs_x AS (
  SELECT airport_id, start_time AS timestamp, arrival_runways, departure_runways, weather_report
  FROM datis_messages
  WHERE airport_id = 'KQRA' AND start_time BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00'
    AND datis_time BETWEEN TIMESTAMP '2024-03-01 00:00:00' - INTERVAL 24 HOUR AND TIMESTAMP '2024-04-01 00:00:00' + INTERVAL 24 HOUR
)
SELECT * FROM configs_x
