-- Earliest-reported airline stand times per flight, either side present.
WITH base AS (SELECT * FROM flight_messages WHERE timestamp BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00' AND arrival_aerodrome_icao_name = 'KQRA'),
arr AS (SELECT gufi, timestamp AS arrival_reported_at, arrival_stand_airline_time
        FROM (SELECT *, row_number() OVER (PARTITION BY gufi ORDER BY timestamp, arrival_stand_airline_time) rn FROM base
              WHERE arrival_stand_airline_time IS NOT NULL) WHERE rn = 1),
dep AS (SELECT gufi, timestamp AS departure_reported_at, departure_stand_airline_time
        FROM (SELECT *, row_number() OVER (PARTITION BY gufi ORDER BY timestamp, departure_stand_airline_time) rn FROM base
              WHERE departure_stand_airline_time IS NOT NULL) WHERE rn = 1)
SELECT COALESCE(arr.gufi, dep.gufi) AS gufi, arrival_reported_at, arrival_stand_airline_time, departure_reported_at,
       departure_stand_airline_time
FROM arr FULL OUTER JOIN dep ON arr.gufi = dep.gufi
