-- First 22 positions train, next 9 test.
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
)
SELECT line_id, t, service_date, y, CASE WHEN t <= 22 THEN 'train' ELSE 'test' END AS split
FROM numbered WHERE t <= 31
