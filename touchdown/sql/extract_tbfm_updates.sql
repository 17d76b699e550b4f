-- Non-sync metering updates of flights bound for the airport.
WITH tbfm_x AS (
  SELECT gufi, timestamp, arrival_meter_fix, arrival_runway, arrival_runway_sta, arrival_runway_eta, arrival_stream_class
  FROM tbfm_messages
  WHERE timestamp BETWEEN TIMESTAMP '2024-02-29 12:00:00' AND TIMESTAMP '2024-04-01 00:00:00' AND sync_message = false
    AND gufi IN (SELECT gufi FROM flight_summary WHERE arrival_aerodrome_icao_name = 'KQRA')
)
SELECT * FROM tbfm_x
