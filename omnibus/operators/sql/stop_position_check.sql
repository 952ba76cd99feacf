-- Haversine distance of at-stop reports from their catalogued stop.
WITH clean AS (
    SELECT DISTINCT ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop,
           CAST(timezone('UTC', ts) AS DATE) AS service_date
    FROM pings
    WHERE ts IS NOT NULL AND line_id IS NOT NULL AND direction IS NOT NULL AND journey_pattern_id IS NOT NULL AND timeframe IS NOT NULL AND vehicle_journey_id IS NOT NULL AND operator IS NOT NULL AND congestion IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND delay_s IS NOT NULL AND block_id IS NOT NULL AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL AND at_stop IS NOT NULL
),
dist AS (
    SELECT c.stop_id,
           2 * 6371000.0 * asin(least(1.0, sqrt(
               pow(sin((radians(s.lat) - radians(c.lat)) / 2), 2)
             + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lon) - radians(c.lon)) / 2), 2)))) AS d
    FROM clean c JOIN stops s ON c.stop_id = s.stop_id
    WHERE c.at_stop = 1
)
SELECT stop_id, COUNT(*) AS n_at_stop, COUNT(*) FILTER (WHERE d > 200) AS n_far,
       MAX(d) AS max_distance_m, AVG(d) AS mean_distance_m
FROM dist GROUP BY stop_id
