-- KPSS statistic of each line's daily delay and of its first and second differences.
WITH clean AS (
    SELECT DISTINCT ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop,
           CAST(timezone('UTC', ts) AS DATE) AS service_date
    FROM pings
    WHERE ts IS NOT NULL AND line_id IS NOT NULL AND direction IS NOT NULL AND journey_pattern_id IS NOT NULL AND timeframe IS NOT NULL AND vehicle_journey_id IS NOT NULL AND operator IS NOT NULL AND congestion IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND delay_s IS NOT NULL AND block_id IS NOT NULL AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL AND at_stop IS NOT NULL
),
series AS (
    SELECT line_id, service_date, AVG(CAST(delay_s AS DOUBLE)) AS y FROM clean GROUP BY line_id, service_date
),
differenced AS (
    SELECT line_id, service_date, y, y - LAG(y) OVER w AS y1, y - 2 * LAG(y) OVER w + LAG(y, 2) OVER w AS y2
    FROM series WINDOW w AS (PARTITION BY line_id ORDER BY service_date)
),
stacked AS (
    SELECT line_id, 0 AS d, service_date, y AS w FROM differenced
    UNION ALL SELECT line_id, 1, service_date, y1 FROM differenced WHERE y1 IS NOT NULL
    UNION ALL SELECT line_id, 2, service_date, y2 FROM differenced WHERE y2 IS NOT NULL
),
centred AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY line_id, d ORDER BY service_date) AS t, w - AVG(w) OVER (PARTITION BY line_id, d) AS e
    FROM stacked
),
running AS (
    SELECT *, SUM(e) OVER (PARTITION BY line_id, d ORDER BY t) AS s FROM centred
),
totals AS (
    SELECT line_id, d, COUNT(*) AS m, SUM(s * s) AS sums, MAX(w) - MIN(w) AS width, FLOOR(4 * (COUNT(*) / 100.0) ** 0.25) AS lags
    FROM running GROUP BY line_id, d
),
variances AS (
    SELECT a.line_id, a.d, SUM(CASE WHEN a.t = b.t THEN 1 ELSE 2 * (1 - (a.t - b.t) / (lags + 1)) END * a.e * b.e) / MAX(m) AS v
    FROM centred a JOIN centred b ON a.line_id = b.line_id AND a.d = b.d AND a.t >= b.t
    JOIN totals q ON q.line_id = a.line_id AND q.d = a.d AND a.t - b.t <= lags
    GROUP BY a.line_id, a.d
)
SELECT line_id, d, m, CASE WHEN width > 1e-9 THEN sums / (m * m * v) END AS statistic,
       CASE WHEN width > 1e-9 THEN sums / (m * m * v) <= 0.463 END AS is_stationary
FROM totals JOIN variances USING (line_id, d)
