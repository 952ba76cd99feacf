-- Daily line delay from the files of the eight earliest file dates only.
WITH dated AS (SELECT *, CAST(strptime(regexp_extract(source_file, '^[^.]*\.(\d{8})', 1), '%Y%m%d') AS DATE) AS file_date FROM pings),
chosen AS (SELECT DISTINCT file_date FROM dated WHERE file_date IS NOT NULL ORDER BY file_date LIMIT 8),
picked AS (SELECT * EXCLUDE (file_date) FROM dated WHERE file_date IN (SELECT file_date FROM chosen)),
clean AS (
    SELECT DISTINCT ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop, CAST(timezone('UTC', ts) AS DATE) AS service_date
    FROM picked WHERE ts IS NOT NULL AND line_id IS NOT NULL AND direction IS NOT NULL AND journey_pattern_id IS NOT NULL AND timeframe IS NOT NULL AND vehicle_journey_id IS NOT NULL AND operator IS NOT NULL AND congestion IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND delay_s IS NOT NULL AND block_id IS NOT NULL AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL AND at_stop IS NOT NULL
)
SELECT line_id, service_date, AVG(CAST(delay_s AS DOUBLE)) AS avg_delay FROM clean GROUP BY line_id, service_date
