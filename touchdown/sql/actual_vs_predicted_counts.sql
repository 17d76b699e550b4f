-- Counts of actual and predicted whole minutes.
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
tfms_x AS (
  SELECT gufi, timestamp, arrival_runway_estimated_time AS tfms_eta
  FROM flight_messages
  WHERE timestamp BETWEEN TIMESTAMP '2024-02-29 12:00:00' AND TIMESTAMP '2024-04-01 00:00:00' AND arrival_aerodrome_icao_name = 'KQRA'
    AND last_update_source = 'TFM' AND arrival_runway_estimated_time IS NOT NULL
),
tbfm_x AS (
  SELECT gufi, timestamp, arrival_meter_fix, arrival_runway, arrival_runway_sta, arrival_runway_eta, arrival_stream_class
  FROM tbfm_messages
  WHERE timestamp BETWEEN TIMESTAMP '2024-02-29 12:00:00' AND TIMESTAMP '2024-04-01 00:00:00' AND sync_message = false
    AND gufi IN (SELECT gufi FROM flight_summary WHERE arrival_aerodrome_icao_name = 'KQRA')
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
),
feed AS (
  SELECT gufi, timestamp, max(sta) AS sta, max(eta) AS eta, max(tfms) AS tfms FROM (
    SELECT gufi, timestamp, NULL::TIMESTAMP AS sta, NULL::TIMESTAMP AS eta, tfms_eta AS tfms FROM tfms_x
    UNION ALL
    SELECT gufi, timestamp, arrival_runway_sta, arrival_runway_eta, NULL::TIMESTAMP FROM tbfm_x)
  GROUP BY gufi, timestamp
),
filled AS (
  SELECT gufi, timestamp,
         last_value(sta IGNORE NULLS) OVER w AS sta, last_value(eta IGNORE NULLS) OVER w AS eta,
         last_value(tfms IGNORE NULLS) OVER w AS tfms
  FROM feed
  WINDOW w AS (PARTITION BY gufi ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
best_log AS (
  SELECT f.gufi, f.timestamp,
         CASE WHEN ft.time_first_tracked IS NOT NULL AND ft.time_first_tracked <= f.timestamp
              THEN COALESCE(f.sta, f.eta, f.tfms) ELSE f.tfms END AS arrival_runway_best_time
  FROM filled f LEFT JOIN first_tracked_x ft ON f.gufi = ft.gufi
),
grid AS (
  SELECT f.*, unnest(generate_series(coalesce(departure_runway_actual_time, time_first_tracked),
                                     arrival_runway_actual_time_via_surveillance + INTERVAL 30 SECOND,
                                     INTERVAL 30 SECOND)) AS timestamp
  FROM flights f
  WHERE coalesce(departure_runway_actual_time, time_first_tracked) <= arrival_runway_actual_time_via_surveillance + INTERVAL 30 SECOND
),
ticks_wide AS (
  SELECT t.gufi, t.timestamp, b.arrival_runway_best_time,
         (date_diff('microsecond', t.timestamp, b.arrival_runway_best_time) / 1e6) AS seconds_to_arrival_runway_best_time,
         (date_diff('microsecond', t.timestamp, t.arrival_runway_actual_time_via_surveillance) / 1e6) AS seconds_to_arrival_runway_actual_time_via_surveillance,
         t.time_first_tracked, t.departure_runway_actual_time, t.major_carrier, t.aircraft_type,
         t.arrival_runway_actual_via_surveillance, t."group", t.op_date,
         t.departure_stand_actual_time, t.departure_stand_initial_time, t.departure_runway_scheduled_time,
         t.arrival_runway_scheduled_time
  FROM (SELECT * FROM grid WHERE time_first_tracked <= timestamp) t
  ASOF LEFT JOIN best_log b ON t.gufi = b.gufi AND t.timestamp >= b.timestamp
),
ticks AS (
  SELECT gufi, timestamp, arrival_runway_best_time, seconds_to_arrival_runway_best_time,
         seconds_to_arrival_runway_actual_time_via_surveillance, time_first_tracked, departure_runway_actual_time,
         major_carrier, aircraft_type, arrival_runway_actual_via_surveillance, "group"
  FROM ticks_wide
),
tbfm_top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY gufi, timestamp ORDER BY
                   arrival_meter_fix DESC NULLS LAST, arrival_runway DESC NULLS LAST, arrival_runway_sta DESC NULLS LAST, arrival_runway_eta DESC NULLS LAST, arrival_stream_class DESC NULLS LAST) AS rn FROM tbfm_x) WHERE rn = 1
),
model_frame AS (
  SELECT t.gufi, t.timestamp, t.arrival_runway_best_time, t.seconds_to_arrival_runway_best_time,
         t.seconds_to_arrival_runway_actual_time_via_surveillance, t.time_first_tracked, t.departure_runway_actual_time,
         t.major_carrier, t.aircraft_type, t.arrival_runway_actual_via_surveillance, t."group",
         b.arrival_meter_fix AS arrival_meter_fix_tbfm, b.arrival_runway AS arrival_runway_tbfm, b.arrival_runway_sta AS arrival_runway_sta_tbfm, b.arrival_runway_eta AS arrival_runway_eta_tbfm, b.arrival_stream_class AS arrival_stream_class_tbfm, b.arrival_runway AS predicted_arrival_runway,
         t.departure_stand_actual_time, t.departure_stand_initial_time, t.departure_runway_scheduled_time,
         t.arrival_runway_scheduled_time
  FROM ticks_wide t ASOF LEFT JOIN tbfm_top b ON t.gufi = b.gufi AND t.timestamp >= b.timestamp
),
guarded AS (
  SELECT *, seconds_to_arrival_runway_best_time AS pred_baseline,
         (timestamp IS NOT NULL AND arrival_runway_best_time IS NOT NULL AND time_first_tracked IS NOT NULL) AS valid_inputs,
         COALESCE(timestamp IS NOT NULL AND arrival_runway_best_time IS NOT NULL AND time_first_tracked IS NOT NULL
                  AND seconds_to_arrival_runway_actual_time_via_surveillance BETWEEN -60 AND 36000, false) AS valid_for_fit,
         CASE WHEN timestamp IS NOT NULL AND arrival_runway_best_time IS NOT NULL AND time_first_tracked IS NOT NULL
                   AND seconds_to_arrival_runway_best_time BETWEEN -60 AND 36000
              THEN seconds_to_arrival_runway_best_time END AS pred_guarded
  FROM model_frame
),
preds AS (
  SELECT 'baseline' AS model, "group", seconds_to_arrival_runway_actual_time_via_surveillance AS label,
         pred_guarded AS prediction FROM guarded
)
SELECT model, "group", floor(label / 60)::BIGINT AS actual_minute, floor(prediction / 60)::BIGINT AS predicted_minute, count(*) AS rows
FROM preds WHERE prediction IS NOT NULL GROUP BY ALL
