-- Neighbouring moments of a run that lie more than two minutes apart.
WITH clean AS (
    SELECT DISTINCT ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop,
           CAST(timezone('UTC', ts) AS DATE) AS service_date
    FROM pings
    WHERE ts IS NOT NULL AND line_id IS NOT NULL AND direction IS NOT NULL AND journey_pattern_id IS NOT NULL AND timeframe IS NOT NULL AND vehicle_journey_id IS NOT NULL AND operator IS NOT NULL AND congestion IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND delay_s IS NOT NULL AND block_id IS NOT NULL AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL AND at_stop IS NOT NULL
),
moments AS (
    SELECT vehicle_id, vehicle_journey_id, ts, MAX(struct_pack(stop_id := stop_id, line_id := line_id)) AS place
    FROM clean GROUP BY vehicle_id, vehicle_journey_id, ts
),
neighbours AS (
    SELECT *, LEAD(ts) OVER (PARTITION BY vehicle_id, vehicle_journey_id ORDER BY ts) AS silent_to FROM moments
)
SELECT vehicle_id, vehicle_journey_id, ts AS silent_from, silent_to, epoch(silent_to) - epoch(ts) AS silent_s, place.line_id AS line_id, place.stop_id AS stop_id
FROM neighbours WHERE epoch(silent_to) - epoch(ts) > 120
