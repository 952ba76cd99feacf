-- Per feed file: rows, distinct reports (NULL equal to NULL), copies, incomplete rows.
WITH per_report AS (
    SELECT source_file, COUNT(*) AS copies,
           MAX(CASE WHEN ts IS NULL OR line_id IS NULL OR direction IS NULL OR journey_pattern_id IS NULL OR timeframe IS NULL OR vehicle_journey_id IS NULL OR operator IS NULL OR congestion IS NULL OR lon IS NULL OR lat IS NULL OR delay_s IS NULL OR block_id IS NULL OR vehicle_id IS NULL OR stop_id IS NULL OR at_stop IS NULL THEN 1 ELSE 0 END) AS incomplete
    FROM pings
    GROUP BY source_file, ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop
)
SELECT source_file, CAST(SUM(copies) AS BIGINT) AS n_rows, COUNT(*) AS n_distinct,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS n_copies, CAST(SUM(copies * incomplete) AS BIGINT) AS n_incomplete
FROM per_report GROUP BY source_file
