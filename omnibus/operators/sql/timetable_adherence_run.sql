-- Planned calls against reports, per line and day.
WITH clean AS (
    SELECT DISTINCT ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop,
           CAST(timezone('UTC', ts) AS DATE) AS service_date
    FROM pings
    WHERE ts IS NOT NULL AND line_id IS NOT NULL AND direction IS NOT NULL AND journey_pattern_id IS NOT NULL AND timeframe IS NOT NULL AND vehicle_journey_id IS NOT NULL AND operator IS NOT NULL AND congestion IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND delay_s IS NOT NULL AND block_id IS NOT NULL AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL AND at_stop IS NOT NULL
),
left_stop AS (SELECT vehicle_journey_id, stop_id, MAX(ts) AS left_ts FROM clean WHERE at_stop = 1 GROUP BY ALL),
calls AS (
    SELECT t.*, left_ts, epoch(left_ts) - epoch(due_ts) AS lateness,
           vehicle_journey_id IN (SELECT vehicle_journey_id FROM clean) AS ran
    FROM timetable t LEFT JOIN left_stop USING (vehicle_journey_id, stop_id)
)
SELECT line_id, service_date, COUNT(DISTINCT vehicle_journey_id) AS n_runs,
       COUNT(DISTINCT vehicle_journey_id) FILTER (NOT ran) AS n_cancelled, COUNT(*) AS n_calls, COUNT(left_ts) AS n_served,
       COUNT(*) FILTER (lateness BETWEEN -60 AND 300) AS n_on_time, AVG(lateness) AS avg_lateness_s
FROM calls GROUP BY line_id, service_date
