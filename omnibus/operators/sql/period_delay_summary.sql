-- Statistics of every numeric column and its relation to delay, per calendar week.
WITH clean AS (
    SELECT DISTINCT ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop,
           CAST(timezone('UTC', ts) AS DATE) AS service_date
    FROM pings
    WHERE ts IS NOT NULL AND line_id IS NOT NULL AND direction IS NOT NULL AND journey_pattern_id IS NOT NULL AND timeframe IS NOT NULL AND vehicle_journey_id IS NOT NULL AND operator IS NOT NULL AND congestion IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND delay_s IS NOT NULL AND block_id IS NOT NULL AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL AND at_stop IS NOT NULL
),
long AS (
    UNPIVOT (SELECT date_trunc('week', service_date)::DATE AS first_date, CAST(delay_s AS DOUBLE) AS y,
                    CAST(line_id AS DOUBLE) AS line_id,
                    CAST(direction AS DOUBLE) AS direction,
                    CAST(vehicle_journey_id AS DOUBLE) AS vehicle_journey_id,
                    CAST(congestion AS DOUBLE) AS congestion,
                    CAST(lon AS DOUBLE) AS lon,
                    CAST(lat AS DOUBLE) AS lat,
                    CAST(delay_s AS DOUBLE) AS delay_s,
                    CAST(block_id AS DOUBLE) AS block_id,
                    CAST(vehicle_id AS DOUBLE) AS vehicle_id,
                    CAST(stop_id AS DOUBLE) AS stop_id,
                    CAST(at_stop AS DOUBLE) AS at_stop
             FROM clean)
    ON line_id, direction, vehicle_journey_id, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop INTO NAME column_name VALUE x
),
shifted AS (  -- long ids less their smallest, so that no digits get lost
    SELECT *, x - MIN(x) OVER (PARTITION BY column_name) AS c FROM long
)
SELECT first_date, first_date + 6 AS last_date, column_name, COUNT(*) AS n, AVG(x) AS mean, STDDEV_SAMP(c) AS stddev, MIN(x) AS min, MAX(x) AS max,
       CASE WHEN MIN(x) < MAX(x) AND MIN(y) < MAX(y) THEN COVAR_POP(c, y) / (STDDEV_POP(c) * STDDEV_POP(y)) END AS corr,
       CASE WHEN MIN(x) < MAX(x) THEN COVAR_POP(c, y) / VAR_POP(c) END AS slope
FROM shifted
GROUP BY first_date, column_name
