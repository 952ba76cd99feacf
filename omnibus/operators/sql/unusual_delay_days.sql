-- Each line's distance from its median delay per day, in medians of that distance.
WITH clean AS (
    SELECT DISTINCT ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop,
           CAST(timezone('UTC', ts) AS DATE) AS service_date
    FROM pings
    WHERE ts IS NOT NULL AND line_id IS NOT NULL AND direction IS NOT NULL AND journey_pattern_id IS NOT NULL AND timeframe IS NOT NULL AND vehicle_journey_id IS NOT NULL AND operator IS NOT NULL AND congestion IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND delay_s IS NOT NULL AND block_id IS NOT NULL AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL AND at_stop IS NOT NULL
),
series AS (
    SELECT line_id, service_date, AVG(CAST(delay_s AS DOUBLE)) AS y FROM clean GROUP BY line_id, service_date
),
usual AS (
    SELECT line_id, MEDIAN(y) AS usual_delay FROM series GROUP BY line_id
),
spreads AS (
    SELECT line_id, MEDIAN(ABS(y - usual_delay)) AS spread FROM series JOIN usual USING (line_id) GROUP BY line_id
),
scored AS (
    SELECT *, CASE WHEN spread > 0 THEN (y - usual_delay) / spread END AS score
    FROM series JOIN usual USING (line_id) JOIN spreads USING (line_id)
)
SELECT line_id, service_date, y AS avg_delay, usual_delay, score, COALESCE(ABS(score) > 5, FALSE) AS is_unusual,
       COUNT(*) FILTER (WHERE ABS(score) > 5) OVER (PARTITION BY service_date) AS n_lines_unusual
FROM scored
