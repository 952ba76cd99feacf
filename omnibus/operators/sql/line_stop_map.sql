-- Position of each stop of each line, with its departures and their mean delay.
WITH clean AS (
    SELECT DISTINCT ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop,
           CAST(timezone('UTC', ts) AS DATE) AS service_date
    FROM pings
    WHERE ts IS NOT NULL AND line_id IS NOT NULL AND direction IS NOT NULL AND journey_pattern_id IS NOT NULL AND timeframe IS NOT NULL AND vehicle_journey_id IS NOT NULL AND operator IS NOT NULL AND congestion IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND delay_s IS NOT NULL AND block_id IS NOT NULL AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL AND at_stop IS NOT NULL
),
marked AS (
    SELECT *,
           COALESCE(at_stop = 1 AND LEAD(at_stop) OVER (
               PARTITION BY service_date, line_id, stop_id
               ORDER BY ts, vehicle_id, at_stop, delay_s, vehicle_journey_id) = 0, FALSE) AS is_departure
    FROM clean
),
departures AS (
    SELECT line_id, stop_id, COUNT(*) AS n, AVG(CAST(delay_s AS DOUBLE)) AS avg_delay FROM marked WHERE is_departure GROUP BY ALL
),
located AS (
    SELECT line_id, stop_id,
           arg_min(struct_pack(lon := lon, lat := lat),
                   struct_pack(a := ts IS NULL, b := ts, c := vehicle_id IS NULL, d := vehicle_id,
                               e := lon IS NULL, f := lon, g := lat IS NULL, h := lat)) AS pos
    FROM pings
    WHERE at_stop = 1 AND stop_id IS NOT NULL AND line_id IS NOT NULL
    GROUP BY line_id, stop_id
)
SELECT line_id, stop_id, pos.lon AS lon, pos.lat AS lat, COALESCE(n, 0) AS n_departures, avg_delay
FROM located LEFT JOIN departures USING (line_id, stop_id)
