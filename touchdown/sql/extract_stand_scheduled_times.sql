-- First still-future stand times, the two sides outer-joined.
WITH base AS (SELECT * FROM flight_messages WHERE timestamp BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00' AND arrival_aerodrome_icao_name = 'KQRA'),
arr AS (SELECT gufi, timestamp AS arrival_stand_scheduled_time_timestamp, arrival_stand_airline_time AS arrival_stand_scheduled_time
        FROM (SELECT *, row_number() OVER (PARTITION BY gufi ORDER BY timestamp, arrival_stand_airline_time) rn FROM base
              WHERE arrival_stand_airline_time IS NOT NULL AND arrival_stand_airline_time > timestamp) WHERE rn = 1),
dep AS (SELECT gufi, timestamp AS departure_stand_scheduled_time_timestamp, departure_stand_airline_time AS departure_stand_scheduled_time
        FROM (SELECT *, row_number() OVER (PARTITION BY gufi ORDER BY timestamp, departure_stand_airline_time) rn FROM base
              WHERE departure_stand_airline_time IS NOT NULL AND departure_stand_airline_time > timestamp) WHERE rn = 1)
SELECT COALESCE(dep.gufi, arr.gufi) AS gufi, departure_stand_scheduled_time_timestamp, departure_stand_scheduled_time,
       arrival_stand_scheduled_time_timestamp, arrival_stand_scheduled_time
FROM dep FULL OUTER JOIN arr ON dep.gufi = arr.gufi
