-- Error of two forecasts of a bus's lateness at its next ten stops.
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
),
numbered AS (
    SELECT *, epoch(departed) - epoch(due_ts) AS late, ROW_NUMBER() OVER (PARTITION BY vehicle_journey_id ORDER BY stop_seq, stop_id) AS i FROM calls
),
cases AS (
    SELECT a.service_date, a.line_id, a.direction, CAST(b.i - a.i AS INT) AS h, a.stop_id AS from_stop, b.stop_id AS to_stop, a.late AS late, b.late AS later
    FROM numbered a JOIN numbered b ON a.vehicle_journey_id = b.vehicle_journey_id AND b.i - a.i BETWEEN 1 AND 10
    WHERE a.late IS NOT NULL AND b.late IS NOT NULL
),
training AS (
    SELECT DISTINCT service_date FROM timetable ORDER BY service_date LIMIT 22
),
changes AS (
    SELECT line_id, direction, h, from_stop, to_stop, AVG(later - late) AS change
    FROM cases WHERE service_date IN (FROM training) GROUP BY ALL
),
errors AS (
    SELECT line_id, h, COUNT(*) AS n_test, SQRT(AVG((late - later) ** 2)) AS naive_rmse, SQRT(AVG((late + COALESCE(change, 0) - later) ** 2)) AS history_rmse
    FROM cases LEFT JOIN changes USING (line_id, direction, h, from_stop, to_stop)
    WHERE service_date NOT IN (FROM training) GROUP BY line_id, h
)
SELECT *, CASE WHEN history_rmse < naive_rmse THEN 'history' ELSE 'naive' END AS best FROM errors
