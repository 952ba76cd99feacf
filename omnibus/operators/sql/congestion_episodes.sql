-- Congested moments of a line joined while at most 300 seconds lie between them.
WITH clean AS (
    SELECT DISTINCT ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop,
           CAST(timezone('UTC', ts) AS DATE) AS service_date
    FROM pings
    WHERE ts IS NOT NULL AND line_id IS NOT NULL AND direction IS NOT NULL AND journey_pattern_id IS NOT NULL AND timeframe IS NOT NULL AND vehicle_journey_id IS NOT NULL AND operator IS NOT NULL AND congestion IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND delay_s IS NOT NULL AND block_id IS NOT NULL AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL AND at_stop IS NOT NULL
),
moments AS (
    SELECT *, ts - LAG(ts) OVER (PARTITION BY line_id ORDER BY ts) AS gap
    FROM (SELECT DISTINCT line_id, ts FROM clean WHERE congestion = 1 AND at_stop = 0)
),
numbered AS (
    SELECT *, COUNT(*) FILTER (gap IS NULL OR gap > INTERVAL 300 SECOND) OVER (PARTITION BY line_id ORDER BY ts) AS episode
    FROM moments
)
SELECT line_id, timezone('UTC', MIN(ts)) AS start_ts, timezone('UTC', MAX(ts)) AS end_ts, epoch(MAX(ts)) - epoch(MIN(ts)) AS duration_s,
       COUNT(DISTINCT ts) AS n_moments, COUNT(DISTINCT vehicle_id) AS n_vehicles
FROM numbered JOIN clean USING (line_id, ts)
WHERE congestion = 1 AND at_stop = 0
GROUP BY line_id, episode
