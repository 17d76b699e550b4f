-- Track updates of flights bound for the airport.
WITH track_x AS (
  SELECT gufi, last_tfm_position_timestamp, last_tfm_position_altitude, last_tfm_position_heading,
         last_tfm_position_latitude, last_tfm_position_longitude, last_tfm_position_speed, timestamp
  FROM tfm_track_messages
  WHERE timestamp BETWEEN TIMESTAMP '2024-02-29 12:00:00' AND TIMESTAMP '2024-04-01 00:00:00'
    AND gufi IN (SELECT gufi FROM flight_summary WHERE arrival_aerodrome_icao_name = 'KQRA')
)
SELECT * FROM track_x
