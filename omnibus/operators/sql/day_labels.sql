-- Per service date: date label, dash label, weekday and the first report time as ctime.
WITH clean AS (
    SELECT DISTINCT ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop,
           CAST(timezone('UTC', ts) AS DATE) AS service_date
    FROM pings
    WHERE ts IS NOT NULL AND line_id IS NOT NULL AND direction IS NOT NULL AND journey_pattern_id IS NOT NULL AND timeframe IS NOT NULL AND vehicle_journey_id IS NOT NULL AND operator IS NOT NULL AND congestion IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND delay_s IS NOT NULL AND block_id IS NOT NULL AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL AND at_stop IS NOT NULL
),
days AS (SELECT service_date, timezone('UTC', MIN(ts)) AS first_ts FROM clean GROUP BY service_date)
SELECT service_date,
       strftime(service_date, '%b') || ' ' || lpad(CAST(day(service_date) AS VARCHAR), 2, ' ') AS date_label,
       strftime(service_date, '%b-%d') AS dash_label,
       strftime(service_date, '%a') AS weekday,
       strftime(first_ts, '%a %b ') || lpad(CAST(day(first_ts) AS VARCHAR), 2, ' ') || strftime(first_ts, ' %H:%M:%S %Y') AS first_ctime
FROM days
