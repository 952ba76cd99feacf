-- Count, mean, sample deviation, minimum and maximum of each numeric column.
WITH clean AS (
    SELECT DISTINCT ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop,
           CAST(timezone('UTC', ts) AS DATE) AS service_date
    FROM pings
    WHERE ts IS NOT NULL AND line_id IS NOT NULL AND direction IS NOT NULL AND journey_pattern_id IS NOT NULL AND timeframe IS NOT NULL AND vehicle_journey_id IS NOT NULL AND operator IS NOT NULL AND congestion IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND delay_s IS NOT NULL AND block_id IS NOT NULL AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL AND at_stop IS NOT NULL
)
    SELECT 'line_id' AS column_name, COUNT(*) AS n, AVG(CAST(line_id AS DOUBLE)) AS mean,
           STDDEV_SAMP(CAST(line_id AS DOUBLE)) AS stddev, CAST(MIN(line_id) AS DOUBLE) AS min, CAST(MAX(line_id) AS DOUBLE) AS max
    FROM clean
UNION ALL
    SELECT 'direction' AS column_name, COUNT(*) AS n, AVG(CAST(direction AS DOUBLE)) AS mean,
           STDDEV_SAMP(CAST(direction AS DOUBLE)) AS stddev, CAST(MIN(direction) AS DOUBLE) AS min, CAST(MAX(direction) AS DOUBLE) AS max
    FROM clean
UNION ALL
    SELECT 'vehicle_journey_id' AS column_name, COUNT(*) AS n, AVG(CAST(vehicle_journey_id AS DOUBLE)) AS mean,
           STDDEV_SAMP(CAST(vehicle_journey_id AS DOUBLE)) AS stddev, CAST(MIN(vehicle_journey_id) AS DOUBLE) AS min, CAST(MAX(vehicle_journey_id) AS DOUBLE) AS max
    FROM clean
UNION ALL
    SELECT 'congestion' AS column_name, COUNT(*) AS n, AVG(CAST(congestion AS DOUBLE)) AS mean,
           STDDEV_SAMP(CAST(congestion AS DOUBLE)) AS stddev, CAST(MIN(congestion) AS DOUBLE) AS min, CAST(MAX(congestion) AS DOUBLE) AS max
    FROM clean
UNION ALL
    SELECT 'lon' AS column_name, COUNT(*) AS n, AVG(CAST(lon AS DOUBLE)) AS mean,
           STDDEV_SAMP(CAST(lon AS DOUBLE)) AS stddev, CAST(MIN(lon) AS DOUBLE) AS min, CAST(MAX(lon) AS DOUBLE) AS max
    FROM clean
UNION ALL
    SELECT 'lat' AS column_name, COUNT(*) AS n, AVG(CAST(lat AS DOUBLE)) AS mean,
           STDDEV_SAMP(CAST(lat AS DOUBLE)) AS stddev, CAST(MIN(lat) AS DOUBLE) AS min, CAST(MAX(lat) AS DOUBLE) AS max
    FROM clean
UNION ALL
    SELECT 'delay_s' AS column_name, COUNT(*) AS n, AVG(CAST(delay_s AS DOUBLE)) AS mean,
           STDDEV_SAMP(CAST(delay_s AS DOUBLE)) AS stddev, CAST(MIN(delay_s) AS DOUBLE) AS min, CAST(MAX(delay_s) AS DOUBLE) AS max
    FROM clean
UNION ALL
    SELECT 'block_id' AS column_name, COUNT(*) AS n, AVG(CAST(block_id AS DOUBLE)) AS mean,
           STDDEV_SAMP(CAST(block_id AS DOUBLE)) AS stddev, CAST(MIN(block_id) AS DOUBLE) AS min, CAST(MAX(block_id) AS DOUBLE) AS max
    FROM clean
UNION ALL
    SELECT 'vehicle_id' AS column_name, COUNT(*) AS n, AVG(CAST(vehicle_id AS DOUBLE)) AS mean,
           STDDEV_SAMP(CAST(vehicle_id AS DOUBLE)) AS stddev, CAST(MIN(vehicle_id) AS DOUBLE) AS min, CAST(MAX(vehicle_id) AS DOUBLE) AS max
    FROM clean
UNION ALL
    SELECT 'stop_id' AS column_name, COUNT(*) AS n, AVG(CAST(stop_id AS DOUBLE)) AS mean,
           STDDEV_SAMP(CAST(stop_id AS DOUBLE)) AS stddev, CAST(MIN(stop_id) AS DOUBLE) AS min, CAST(MAX(stop_id) AS DOUBLE) AS max
    FROM clean
UNION ALL
    SELECT 'at_stop' AS column_name, COUNT(*) AS n, AVG(CAST(at_stop AS DOUBLE)) AS mean,
           STDDEV_SAMP(CAST(at_stop AS DOUBLE)) AS stddev, CAST(MIN(at_stop) AS DOUBLE) AS min, CAST(MAX(at_stop) AS DOUBLE) AS max
    FROM clean
