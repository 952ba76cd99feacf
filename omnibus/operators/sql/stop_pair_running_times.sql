-- Actual and planned seconds between neighbouring stops of a run.
WITH clean AS (
    SELECT DISTINCT ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop,
           CAST(timezone('UTC', ts) AS DATE) AS service_date
    FROM pings
    WHERE ts IS NOT NULL AND line_id IS NOT NULL AND direction IS NOT NULL AND journey_pattern_id IS NOT NULL AND timeframe IS NOT NULL AND vehicle_journey_id IS NOT NULL AND operator IS NOT NULL AND congestion IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND delay_s IS NOT NULL AND block_id IS NOT NULL AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL AND at_stop IS NOT NULL
),
left_stop AS (SELECT vehicle_journey_id, stop_id, MAX(ts) AS left_ts FROM clean WHERE at_stop = 1 GROUP BY ALL),
pairs AS (
    SELECT *, LEAD(stop_id) OVER run AS to_stop_id, LEAD(left_ts) OVER run AS to_left, LEAD(due_ts) OVER run AS to_due
    FROM timetable LEFT JOIN left_stop USING (vehicle_journey_id, stop_id)
    WINDOW run AS (PARTITION BY vehicle_journey_id ORDER BY stop_seq, stop_id)
)
SELECT line_id, direction, stop_id AS from_stop_id, to_stop_id, COUNT(*) AS n_runs,
       AVG(epoch(to_left) - epoch(left_ts)) AS avg_running_s, AVG(epoch(to_due) - epoch(due_ts)) AS avg_planned_s,
       AVG(CASE WHEN epoch(to_left) - epoch(to_due) BETWEEN -60 AND 300 THEN 1.0 ELSE 0.0 END) AS on_time_share
FROM pairs
WHERE left_ts IS NOT NULL AND due_ts IS NOT NULL AND to_left IS NOT NULL AND to_due IS NOT NULL
GROUP BY line_id, direction, stop_id, to_stop_id
