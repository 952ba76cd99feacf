-- Previous-day versus drift forecast on the same test days (positions 23..31).
WITH clean AS (
    SELECT DISTINCT ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop,
           CAST(timezone('UTC', ts) AS DATE) AS service_date
    FROM pings
    WHERE ts IS NOT NULL AND line_id IS NOT NULL AND direction IS NOT NULL AND journey_pattern_id IS NOT NULL AND timeframe IS NOT NULL AND vehicle_journey_id IS NOT NULL AND operator IS NOT NULL AND congestion IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND delay_s IS NOT NULL AND block_id IS NOT NULL AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL AND at_stop IS NOT NULL
),
series AS (
    SELECT line_id, service_date, AVG(CAST(delay_s AS DOUBLE)) AS y
    FROM clean GROUP BY line_id, service_date
),
numbered AS (
    SELECT line_id, CAST(ROW_NUMBER() OVER (PARTITION BY line_id ORDER BY service_date) AS INTEGER) AS t, service_date, y
    FROM series
),
stats AS (
    SELECT line_id, COUNT(*) AS n, MAX(CASE WHEN t = 1 THEN y END) AS y1, MAX(CASE WHEN t = 22 THEN y END) AS y22
    FROM numbered GROUP BY line_id
),
scored AS (
    SELECT n.line_id, n.t, n.y, LAG(n.y) OVER (PARTITION BY n.line_id ORDER BY n.t) AS prev,
           s.y22 + (n.t - 22) * (s.y22 - s.y1) / 21 AS drift_fc, s.n
    FROM numbered n JOIN stats s USING (line_id)
)
SELECT line_id, CAST(COUNT(*) AS INTEGER) AS n_test,
       sqrt(AVG((y - prev) * (y - prev))) AS naive_rmse,
       sqrt(AVG((y - drift_fc) * (y - drift_fc))) AS drift_rmse,
       CASE WHEN sqrt(AVG((y - prev) * (y - prev))) <= sqrt(AVG((y - drift_fc) * (y - drift_fc))) THEN 'naive' ELSE 'drift' END AS best
FROM scored WHERE n >= 23 AND t BETWEEN 23 AND 31
GROUP BY line_id
