-- Random walk with drift on each line's first 22 days, nine days ahead.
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
train AS (SELECT * FROM numbered WHERE t <= 22),
fit AS (
    SELECT line_id, COUNT(*) AS n1, arg_max(y, t) AS y_last, arg_min(y, t) AS y_first
    FROM train GROUP BY line_id HAVING COUNT(*) >= 2
),
fit2 AS (SELECT *, (y_last - y_first) / (n1 - 1) AS drift FROM fit),
diffs AS (
    SELECT line_id, y - LAG(y) OVER (PARTITION BY line_id ORDER BY t) AS dy FROM train
),
sig AS (
    SELECT f.line_id, SUM((d.dy - f.drift) * (d.dy - f.drift)) / (f.n1 - 1) AS sigma2
    FROM fit2 f JOIN diffs d USING (line_id) WHERE d.dy IS NOT NULL GROUP BY f.line_id, f.n1
),
steps AS (
    SELECT f.line_id, f.y_last, f.drift, f.n1, s.sigma2, UNNEST(range(1, 10)) AS h
    FROM fit2 f JOIN sig s USING (line_id)
),
horizon AS (
    SELECT line_id, h, y_last + h * drift AS forecast, drift, sigma2,
           CASE WHEN sigma2 > 0 THEN (n1 - 1) * (ln(2 * pi() * sigma2) + 1) + 4 END AS aic
    FROM steps
),
joined AS (
    SELECT hz.*, n.service_date, n.y AS actual
    FROM horizon hz LEFT JOIN numbered n ON n.line_id = hz.line_id AND n.t = 22 + hz.h
)
SELECT line_id, CAST(h AS INTEGER) AS h, service_date, actual, forecast, drift, sigma2, aic,
       sqrt(AVG((actual - forecast) * (actual - forecast)) OVER (PARTITION BY line_id)) AS test_rmse
FROM joined
