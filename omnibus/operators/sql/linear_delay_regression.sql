-- Least squares of daily line mean delay on congestion instants and departures.
-- Normal equations for y = b0 + b1 a + b2 b, solved by Cramer's rule.
WITH -- Per line and day: congestion instants, departures and mean delay.
clean AS (
    SELECT DISTINCT ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop,
           CAST(timezone('UTC', ts) AS DATE) AS service_date
    FROM pings
    WHERE ts IS NOT NULL AND line_id IS NOT NULL AND direction IS NOT NULL AND journey_pattern_id IS NOT NULL AND timeframe IS NOT NULL AND vehicle_journey_id IS NOT NULL AND operator IS NOT NULL AND congestion IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND delay_s IS NOT NULL AND block_id IS NOT NULL AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL AND at_stop IS NOT NULL
),
marked AS (
    SELECT *,
           COALESCE(at_stop = 1 AND LEAD(at_stop) OVER (
               PARTITION BY service_date, line_id, stop_id
               ORDER BY ts, vehicle_id, at_stop, delay_s, vehicle_journey_id) = 0, FALSE) AS is_departure
    FROM clean
),
feat AS (
    SELECT line_id, service_date,
           COUNT(DISTINCT CASE WHEN congestion = 1 AND at_stop = 0 THEN ts END) AS n_congestions,
           COUNT(*) FILTER (WHERE is_departure) AS n_stop_events,
           AVG(CAST(delay_s AS DOUBLE)) AS avg_delay
    FROM marked GROUP BY line_id, service_date
),
xy AS (SELECT CAST(n_congestions AS DOUBLE) AS a, CAST(n_stop_events AS DOUBLE) AS b, avg_delay AS y FROM feat),
s AS (
    SELECT COUNT(*) AS n, SUM(a) AS sa, SUM(b) AS sb, SUM(a * a) AS saa, SUM(a * b) AS sab, SUM(b * b) AS sbb,
           SUM(y) AS sy, SUM(a * y) AS say, SUM(b * y) AS sby
    FROM xy
),
det AS (
    SELECT *,
           n * (saa * sbb - sab * sab) - sa * (sa * sbb - sab * sb) + sb * (sa * sab - saa * sb) AS d,
           sy * (saa * sbb - sab * sab) - sa * (say * sbb - sab * sby) + sb * (say * sab - saa * sby) AS d0,
           n * (say * sbb - sby * sab) - sy * (sa * sbb - sab * sb) + sb * (sa * sby - say * sb) AS d1,
           n * (saa * sby - sab * say) - sa * (sa * sby - say * sb) + sy * (sa * sab - saa * sb) AS d2
    FROM s
),
coef AS (
    SELECT n, CASE WHEN abs(d) > 1e-9 * greatest(1, abs(n * saa * sbb)) THEN d0 / d END AS b0,
           CASE WHEN abs(d) > 1e-9 * greatest(1, abs(n * saa * sbb)) THEN d1 / d END AS b1,
           CASE WHEN abs(d) > 1e-9 * greatest(1, abs(n * saa * sbb)) THEN d2 / d END AS b2
    FROM det
)
SELECT b0 AS intercept, b1 AS coef_congestions, b2 AS coef_stop_events, n AS n_rows,
       CASE WHEN b0 IS NOT NULL THEN (SELECT sqrt(AVG((y - (b0 + b1 * a + b2 * b)) * (y - (b0 + b1 * a + b2 * b)))) FROM xy) END AS rmse
FROM coef
