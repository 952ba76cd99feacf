-- Gaps between consecutive departures per line, stop and day: count, mean, deviation, ratio.
WITH clean AS (
    SELECT DISTINCT ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop,
           CAST(timezone('UTC', ts) AS DATE) AS service_date
    FROM pings
    WHERE ts IS NOT NULL AND line_id IS NOT NULL AND direction IS NOT NULL AND journey_pattern_id IS NOT NULL AND timeframe IS NOT NULL AND vehicle_journey_id IS NOT NULL AND operator IS NOT NULL AND congestion IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND delay_s IS NOT NULL AND block_id IS NOT NULL AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL AND at_stop IS NOT NULL
),
marked AS (
    SELECT *,
           COALESCE(at_stop = 1 AND LEAD(at_stop) OVER (
               PARTITION BY service_date, line_id, stop_id, vehicle_id
               ORDER BY ts, at_stop, delay_s, vehicle_journey_id) = 0, FALSE) AS is_departure
    FROM clean
),
gaps AS (
    SELECT line_id, stop_id, service_date,
           epoch(ts) - LAG(epoch(ts)) OVER (PARTITION BY service_date, line_id, stop_id ORDER BY ts, vehicle_id, delay_s) AS gap
    FROM marked WHERE is_departure
)
SELECT line_id, stop_id, service_date, COUNT(*) AS n_departures, COUNT(gap) AS n_gaps,
       AVG(gap) AS mean_headway_s, STDDEV_SAMP(gap) AS std_headway_s,
       CASE WHEN AVG(gap) > 0 THEN STDDEV_SAMP(gap) / AVG(gap) END AS headway_cv
FROM gaps GROUP BY line_id, stop_id, service_date
