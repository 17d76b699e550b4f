-- Best landing estimate per flight and feed timestamp.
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
)
SELECT * FROM best_log
