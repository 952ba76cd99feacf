-- Each run's delay at start and end, distance, and the delay carried over from the run before.
WITH clean AS (
    SELECT DISTINCT ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop,
           CAST(timezone('UTC', ts) AS DATE) AS service_date
    FROM pings
    WHERE ts IS NOT NULL AND line_id IS NOT NULL AND direction IS NOT NULL AND journey_pattern_id IS NOT NULL AND timeframe IS NOT NULL AND vehicle_journey_id IS NOT NULL AND operator IS NOT NULL AND congestion IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND delay_s IS NOT NULL AND block_id IS NOT NULL AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL AND at_stop IS NOT NULL
),
numbered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY block_id, vehicle_journey_id ORDER BY ts, stop_id, at_stop, delay_s, lon, lat, line_id) AS i,
           COUNT(*) OVER (PARTITION BY block_id, vehicle_journey_id) AS n
    FROM clean
),
located AS (
    SELECT *, LAG(lon) OVER w AS lon0, LAG(lat) OVER w AS lat0
    FROM numbered WHERE NOT (lon = 0 AND lat = 0)
    WINDOW w AS (PARTITION BY block_id, vehicle_journey_id ORDER BY i)
),
distances AS (
    SELECT block_id, vehicle_journey_id,
           SUM(2 * 6371000 * ASIN(LEAST(1, SQRT(SIN(RADIANS(lat - lat0) / 2) ** 2
               + COS(RADIANS(lat0)) * COS(RADIANS(lat)) * SIN(RADIANS(lon - lon0) / 2) ** 2)))) AS metres
    FROM located WHERE lon0 IS NOT NULL GROUP BY block_id, vehicle_journey_id
),
runs AS (
    SELECT a.block_id, a.vehicle_journey_id, a.line_id, a.ts AS start_ts, b.ts AS end_ts, a.delay_s AS start_delay_s, b.delay_s AS end_delay_s
    FROM numbered a JOIN numbered b ON a.block_id = b.block_id AND a.vehicle_journey_id = b.vehicle_journey_id AND a.i = 1 AND b.i = b.n
)
SELECT block_id, vehicle_journey_id, line_id, start_ts, end_ts, start_delay_s, end_delay_s, COALESCE(metres, 0) AS distance_m,
       LAG(end_delay_s) OVER (PARTITION BY block_id ORDER BY start_ts, vehicle_journey_id) AS carried_delay_s
FROM runs LEFT JOIN distances USING (block_id, vehicle_journey_id)
