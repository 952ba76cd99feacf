-- Autocorrelation by lag (whole-series mean and denominator) with its 95% band.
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
centered AS (
    SELECT line_id, t, y - AVG(y) OVER (PARTITION BY line_id) AS e, COUNT(*) OVER (PARTITION BY line_id) AS n
    FROM numbered
),
lagged AS (SELECT line_id, t, e, n, UNNEST(range(0, 15)) AS k FROM centered),
sums AS (
    SELECT a.line_id, a.k, ANY_VALUE(a.n) AS n, SUM(a.e * b.e) AS s
    FROM lagged a JOIN centered b ON b.line_id = a.line_id AND b.t = a.t - a.k
    GROUP BY a.line_id, a.k
),
denoms AS (SELECT line_id, SUM(e * e) AS s0 FROM centered GROUP BY line_id),
acf AS (
    SELECT s.line_id, s.k, s.n, CASE WHEN d.s0 <> 0 THEN s.s / d.s0 END AS r
    FROM sums s JOIN denoms d USING (line_id)
    WHERE s.k <= s.n - 1
)
SELECT line_id, CAST(k AS INTEGER) AS lag, r AS acf,
       CASE WHEN k >= 1 AND r IS NOT NULL THEN 1.96 * sqrt((1 + 2 * COALESCE(SUM(CASE WHEN k >= 1 THEN r * r END)
            OVER (PARTITION BY line_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
FROM acf
