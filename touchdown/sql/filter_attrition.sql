-- Rows before and removed by each flight-table filter.
WITH summary_x AS (
  SELECT gufi, aircraft_engine_class, aircraft_type, major_carrier, carrier, flight_type, international,
         arrival_aerodrome_icao_name,
         COALESCE(arrival_stand_actual, arrival_stand_user, arrival_stand_airline) AS arrival_stand_actual,
         COALESCE(arrival_stand_actual_time, arrival_stand_airline_time) AS arrival_stand_actual_time,
         arrival_stand_initial_time, arrival_movement_area_actual_time,
         COALESCE(arrival_runway_actual, arrival_runway_user, arrival_runway_assigned, arrival_runway_airline) AS arrival_runway_actual,
         arrival_runway_actual_time, arrival_runway_scheduled_time,
         COALESCE(departure_stand_actual_time, departure_stand_airline_time) AS departure_stand_actual_time,
         departure_stand_initial_time, departure_movement_area_actual_time,
         COALESCE(departure_runway_actual, departure_runway_user, departure_runway_assigned, departure_runway_airline) AS departure_runway_actual,
         departure_runway_actual_time, departure_runway_scheduled_time, estimated_departure_clearance_time,
         departure_runway_metered_time_value,
         (date_diff('microsecond', departure_runway_scheduled_time, departure_runway_actual_time) / 1e6) AS actual_departure_runway_delay_vs_schedule,
         (date_diff('microsecond', estimated_departure_clearance_time, departure_runway_actual_time) / 1e6) AS actual_departure_runway_EDCT_compliance,
         (date_diff('microsecond', departure_runway_metered_time_value, departure_runway_actual_time) / 1e6) AS actual_departure_runway_APREQ_compliance
  FROM flight_summary
  WHERE arrival_aerodrome_icao_name = 'KQRA'
    AND arrival_runway_actual_time BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00'
    AND cancelled IS NULL
    AND sensitive_data IS NOT TRUE
),
settings AS (
  SELECT airport_iata, tz_name, surface_surveillance_available AS surv, known_runways
  FROM airport_settings WHERE airport_icao = 'KQRA'
),
truth_x AS (
  SELECT d.gufi, d.arrival_runway_actual_time, d.arrival_runway_actual, d.distance_from_runway, d.points_on_runway
  FROM runway_detections d, settings s
  WHERE d.arrival_aerodrome_iata_name = s.airport_iata
    AND d.arrival_runway_actual_time BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00'
    AND d.points_on_runway = s.surv
),
first_tracked_x AS (
  SELECT gufi, min(timestamp) AS time_first_tracked
  FROM flight_messages
  WHERE timestamp BETWEEN TIMESTAMP '2024-02-29 12:00:00' AND TIMESTAMP '2024-04-01 00:00:00'
    AND arrival_aerodrome_icao_name = 'KQRA'
    AND position_latitude IS NOT NULL
    AND last_update_source IN ('TFM', 'TMA')
  GROUP BY gufi
),
landing_pairs AS (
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
),
joined AS (
  SELECT s.*, t.arrival_runway_actual_time AS arrival_runway_actual_time_via_surveillance,
         t.arrival_runway_actual AS arrival_runway_actual_via_surveillance, t.distance_from_runway, t.points_on_runway
  FROM (SELECT DISTINCT * FROM summary_x) s LEFT JOIN truth_x t ON s.gufi = t.gufi
),
attached AS (
  SELECT j.*, ft.time_first_tracked, l.timestamp AS timestamp_at_landing, l.arrival_runway_actual_time AS arrival_runway_actual_time_at_landing, l.position_timestamp AS position_timestamp_at_landing, l.position_altitude AS position_altitude_at_landing, l.position_latitude AS position_latitude_at_landing, l.position_longitude AS position_longitude_at_landing, l.position_source AS position_source_at_landing, l.position_speed AS position_speed_at_landing, l.position_heading AS position_heading_at_landing
  FROM joined j LEFT JOIN first_tracked_x ft ON j.gufi = ft.gufi LEFT JOIN landing_x l ON j.gufi = l.gufi
),
survivors AS (
  SELECT a.*, s.tz_name FROM attached a, settings s
  WHERE (NOT s.surv OR a.points_on_runway)
    AND abs(date_diff('microsecond', a.arrival_runway_actual_time, a.arrival_runway_actual_time_via_surveillance)) <= 600000000
    AND a.arrival_runway_actual_time_via_surveillance IS NOT NULL
    AND abs(date_diff('microsecond', a.arrival_runway_actual_time_via_surveillance, a.position_timestamp_at_landing)) <= 600000000
),
one_per_flight AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY gufi ORDER BY arrival_runway_actual_time NULLS LAST,
                                 arrival_runway_actual_time_via_surveillance NULLS LAST) AS rn
    FROM survivors) WHERE rn = 1
),
flights AS (
  SELECT gufi, departure_runway_actual_time, departure_stand_actual_time, departure_stand_initial_time,
         departure_runway_scheduled_time, time_first_tracked, arrival_runway_scheduled_time, major_carrier, aircraft_type,
         arrival_runway_actual_via_surveillance, arrival_runway_actual_time_via_surveillance, position_source_at_landing,
         position_timestamp_at_landing, position_altitude_at_landing, position_latitude_at_landing,
         position_longitude_at_landing, position_speed_at_landing, position_heading_at_landing,
         CASE WHEN ('0x' || substr(md5('1234|' || strftime(op_date, '%Y-%m-%d')), 1, 8))::BIGINT / 4294967296.0 < 0.3
              THEN 'test' ELSE 'train' END AS "group",
         op_date
  FROM (SELECT *, (timezone(tz_name, timezone('UTC', arrival_runway_actual_time_via_surveillance)) - INTERVAL 4 HOUR)::DATE AS op_date
        FROM one_per_flight)
)
, c AS (SELECT
   (SELECT count(*) FROM summary_x) AS c0,
   (SELECT count(*) FROM (SELECT DISTINCT * FROM summary_x)) AS c1,
   (SELECT count(*) FROM attached) AS a0,
   (SELECT count(*) FROM attached, settings s WHERE (NOT s.surv OR points_on_runway)) AS a1,
   (SELECT count(*) FROM attached, settings s WHERE (NOT s.surv OR points_on_runway)
      AND abs(date_diff('microsecond', arrival_runway_actual_time, arrival_runway_actual_time_via_surveillance)) <= 600000000) AS a2,
   (SELECT count(*) FROM attached, settings s WHERE (NOT s.surv OR points_on_runway)
      AND abs(date_diff('microsecond', arrival_runway_actual_time, arrival_runway_actual_time_via_surveillance)) <= 600000000
      AND arrival_runway_actual_time_via_surveillance IS NOT NULL) AS a3,
   (SELECT count(*) FROM survivors) AS a4,
   (SELECT count(*) FROM flights) AS a5)
SELECT step_index::INTEGER AS step_index, step, rows_before, rows_removed,
       CASE WHEN rows_before = 0 THEN NULL ELSE 100.0 * rows_removed / rows_before END AS percent_removed FROM (
  SELECT 1 AS step_index, 'distinct_rows' AS step, c0 AS rows_before, c0 - c1 AS rows_removed FROM c
  UNION ALL SELECT 2, 'points_on_runway', a0, a0 - a1 FROM c
  UNION ALL SELECT 3, 'landing_time_agreement', a1, a1 - a2 FROM c
  UNION ALL SELECT 4, 'ground_truth_present', a2, a2 - a3 FROM c
  UNION ALL SELECT 5, 'landing_position_agreement', a3, a3 - a4 FROM c
  UNION ALL SELECT 6, 'one_row_per_flight', a4, a4 - a5 FROM c)
