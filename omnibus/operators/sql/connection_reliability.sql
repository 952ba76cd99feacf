-- Planned changes between two lines at a stop, 2 to 10 minutes apart, and how often they were caught.
WITH clean AS (
    SELECT DISTINCT ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop,
           CAST(timezone('UTC', ts) AS DATE) AS service_date
    FROM pings
    WHERE ts IS NOT NULL AND line_id IS NOT NULL AND direction IS NOT NULL AND journey_pattern_id IS NOT NULL AND timeframe IS NOT NULL AND vehicle_journey_id IS NOT NULL AND operator IS NOT NULL AND congestion IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND delay_s IS NOT NULL AND block_id IS NOT NULL AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL AND at_stop IS NOT NULL
),
visits AS (
    SELECT vehicle_journey_id, stop_id, MIN(ts) AS arrived, MAX(ts) AS departed FROM clean WHERE at_stop = 1 GROUP BY vehicle_journey_id, stop_id
),
calls AS (
    SELECT t.*, arrived, departed FROM timetable t LEFT JOIN visits USING (vehicle_journey_id, stop_id)
)
SELECT a.stop_id, a.line_id AS from_line_id, b.line_id AS to_line_id, COUNT(*) AS n_planned, COUNT(b.departed >= a.arrived) AS n_observed,
       COUNT(*) FILTER (WHERE b.departed >= a.arrived) AS n_caught,
       AVG(CASE WHEN b.departed >= a.arrived THEN 1.0 WHEN b.departed < a.arrived THEN 0.0 END) AS caught_share,
       AVG(epoch(b.departed) - epoch(a.arrived)) FILTER (WHERE b.departed >= a.arrived) AS avg_wait_s
FROM calls a JOIN calls b ON a.stop_id = b.stop_id AND a.line_id <> b.line_id AND epoch(b.due_ts) - epoch(a.due_ts) BETWEEN 120 AND 600
GROUP BY a.stop_id, a.line_id, b.line_id
