-- Each flight paired with every overlapping 10-day batch (1-day overlap) covering its landing.
WITH b AS (SELECT * FROM (VALUES (0, DATE '2024-03-01', DATE '2024-03-12'), (1, DATE '2024-03-11', DATE '2024-03-22'),
                                 (2, DATE '2024-03-21', DATE '2024-04-01'), (3, DATE '2024-03-31', DATE '2024-04-02'))
           v(batch_index, batch_start, batch_end))
SELECT DISTINCT b.batch_index::INTEGER AS batch_index, b.batch_start, b.batch_end, f.gufi
FROM flight_summary f JOIN b ON f.arrival_runway_actual_time BETWEEN b.batch_start::TIMESTAMP AND b.batch_end::TIMESTAMP
WHERE f.arrival_aerodrome_icao_name = 'KQRA'
