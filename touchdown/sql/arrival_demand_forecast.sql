-- Landings per quarter-hour as announced 30, 60 and 120 minutes ahead, and those that came.
WITH first_tracked_x AS (
  SELECT gufi, min(timestamp) AS time_first_tracked
  FROM flight_messages
  WHERE timestamp BETWEEN TIMESTAMP '2024-02-29 12:00:00' AND TIMESTAMP '2024-04-01 00:00:00'
    AND arrival_aerodrome_icao_name = 'KQRA'
    AND position_latitude IS NOT NULL
    AND last_update_source IN ('TFM', 'TMA')
  GROUP BY gufi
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
settings AS (
  SELECT airport_iata, surface_surveillance_available AS surv FROM airport_settings WHERE airport_icao = 'KQRA'
),
landed AS (
  SELECT gufi, min(arrival_runway_actual_time) AS landing
  FROM runway_detections d, settings s
  WHERE d.arrival_aerodrome_iata_name = s.airport_iata
    AND d.arrival_runway_actual_time BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00'
    AND d.points_on_runway = s.surv
  GROUP BY gufi
),
grid AS (
  SELECT h.horizon_minutes, t.interval_start
  FROM (SELECT unnest([30, 60, 120])::INTEGER AS horizon_minutes) h,
       (SELECT unnest(generate_series(TIMESTAMP '2024-03-01 00:00:00', TIMESTAMP '2024-03-31 23:45:00',
                                      INTERVAL 15 MINUTE)) AS interval_start) t
),
known AS (
  SELECT g.horizon_minutes, g.interval_start, b.gufi, arg_max(struct_pack(v := b.arrival_runway_best_time), b.timestamp).v AS best
  FROM grid g JOIN best_log b ON b.timestamp <= g.interval_start - to_minutes(g.horizon_minutes)
  GROUP BY ALL
),
announced AS (
  SELECT horizon_minutes, interval_start, gufi FROM known
  WHERE best >= interval_start AND best < interval_start + INTERVAL 15 MINUTE
)
SELECT g.horizon_minutes, g.interval_start,
       (SELECT count(*) FROM announced a WHERE a.horizon_minutes = g.horizon_minutes
          AND a.interval_start = g.interval_start) AS predicted_landings,
       (SELECT count(*) FROM landed l WHERE l.landing >= g.interval_start
          AND l.landing < g.interval_start + INTERVAL 15 MINUTE) AS actual_landings,
       (SELECT count(*) FROM announced a JOIN landed l USING (gufi) WHERE a.horizon_minutes = g.horizon_minutes
          AND a.interval_start = g.interval_start AND l.landing >= a.interval_start
          AND l.landing < a.interval_start + INTERVAL 15 MINUTE) AS hits
FROM grid g
