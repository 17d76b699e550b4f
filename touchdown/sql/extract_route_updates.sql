-- Filed routes of flights bound for the airport.
WITH routes_x AS (
  SELECT gufi, timestamp, route_text, fix_list_values
  FROM flight_messages
  WHERE timestamp BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00' AND arrival_aerodrome_icao_name = 'KQRA' AND route_text IS NOT NULL
)
SELECT * FROM routes_x
