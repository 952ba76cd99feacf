-- The first twenty cleaned reports in time order.
WITH clean AS (
    SELECT DISTINCT ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop,
           CAST(timezone('UTC', ts) AS DATE) AS service_date
    FROM pings
    WHERE ts IS NOT NULL AND line_id IS NOT NULL AND direction IS NOT NULL AND journey_pattern_id IS NOT NULL AND timeframe IS NOT NULL AND vehicle_journey_id IS NOT NULL AND operator IS NOT NULL AND congestion IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND delay_s IS NOT NULL AND block_id IS NOT NULL AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL AND at_stop IS NOT NULL
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ts, vehicle_id, stop_id, at_stop, delay_s, vehicle_journey_id) AS INTEGER) AS rank,
       timezone('UTC', ts) AS ts, vehicle_id, stop_id, at_stop, delay_s, vehicle_journey_id, line_id
FROM clean
ORDER BY ts, vehicle_id, stop_id, at_stop, delay_s, vehicle_journey_id
LIMIT 20
