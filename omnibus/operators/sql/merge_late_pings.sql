-- Per service date: distinct complete reports, and those first delivered by a file of a later date.
WITH firsts AS (
    SELECT ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop, MIN(CAST(strptime(regexp_extract(source_file, '^[^.]*\.(\d{8})', 1), '%Y%m%d') AS DATE)) AS first_file_date
    FROM pings WHERE ts IS NOT NULL AND line_id IS NOT NULL AND direction IS NOT NULL AND journey_pattern_id IS NOT NULL AND timeframe IS NOT NULL AND vehicle_journey_id IS NOT NULL AND operator IS NOT NULL AND congestion IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND delay_s IS NOT NULL AND block_id IS NOT NULL AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL AND at_stop IS NOT NULL
    GROUP BY ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop
)
SELECT CAST(timezone('UTC', ts) AS DATE) AS service_date, COUNT(*) AS n_reports,
       COUNT(*) FILTER (WHERE first_file_date > CAST(timezone('UTC', ts) AS DATE)) AS n_late
FROM firsts GROUP BY 1
