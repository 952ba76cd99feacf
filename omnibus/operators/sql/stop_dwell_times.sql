-- Visits (runs of consecutive at-stop reports of one vehicle) and dwell time per line, stop and day.
WITH clean AS (
    SELECT DISTINCT ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop,
           CAST(timezone('UTC', ts) AS DATE) AS service_date
    FROM pings
    WHERE ts IS NOT NULL AND line_id IS NOT NULL AND direction IS NOT NULL AND journey_pattern_id IS NOT NULL AND timeframe IS NOT NULL AND vehicle_journey_id IS NOT NULL AND operator IS NOT NULL AND congestion IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND delay_s IS NOT NULL AND block_id IS NOT NULL AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL AND at_stop IS NOT NULL
),
seq AS (
    SELECT *,
           LAG(at_stop) OVER w AS prev_at, LEAD(at_stop) OVER w AS next_at, epoch(ts) AS secs
    FROM clean
    WINDOW w AS (PARTITION BY service_date, line_id, stop_id, vehicle_id ORDER BY ts, at_stop, delay_s, vehicle_journey_id)
),
agg AS (
    SELECT line_id, stop_id, service_date,
           COUNT(*) FILTER (WHERE at_stop = 1 AND prev_at IS DISTINCT FROM 1) AS n_visits,
           SUM(secs) FILTER (WHERE at_stop = 1 AND next_at IS DISTINCT FROM 1)
             - SUM(secs) FILTER (WHERE at_stop = 1 AND prev_at IS DISTINCT FROM 1) AS total_dwell_s
    FROM seq GROUP BY line_id, stop_id, service_date
)
SELECT line_id, stop_id, service_date, n_visits, total_dwell_s, total_dwell_s / n_visits AS avg_dwell_s
FROM agg WHERE n_visits > 0
