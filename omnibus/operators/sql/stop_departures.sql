-- Departures found as a numbered self-join: row r at the stop, row r + 1 not.
WITH clean AS (
    SELECT DISTINCT ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop,
           CAST(timezone('UTC', ts) AS DATE) AS service_date
    FROM pings
    WHERE ts IS NOT NULL AND line_id IS NOT NULL AND direction IS NOT NULL AND journey_pattern_id IS NOT NULL AND timeframe IS NOT NULL AND vehicle_journey_id IS NOT NULL AND operator IS NOT NULL AND congestion IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND delay_s IS NOT NULL AND block_id IS NOT NULL AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL AND at_stop IS NOT NULL
),
numbered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY service_date, line_id, stop_id
                                 ORDER BY ts, vehicle_id, at_stop, delay_s, vehicle_journey_id) AS r
    FROM clean
)
SELECT a.line_id, a.stop_id, a.service_date, timezone('UTC', a.ts) AS ts, a.vehicle_id, a.delay_s
FROM numbered a
JOIN numbered b
  ON a.service_date = b.service_date AND a.line_id = b.line_id AND a.stop_id = b.stop_id AND b.r = a.r + 1
WHERE a.at_stop = 1 AND b.at_stop = 0
