-- Pearson correlation of delay with each numeric column; NULL for a constant column.
WITH clean AS (
    SELECT DISTINCT ts, line_id, direction, journey_pattern_id, timeframe, vehicle_journey_id, operator, congestion, lon, lat, delay_s, block_id, vehicle_id, stop_id, at_stop,
           CAST(timezone('UTC', ts) AS DATE) AS service_date
    FROM pings
    WHERE ts IS NOT NULL AND line_id IS NOT NULL AND direction IS NOT NULL AND journey_pattern_id IS NOT NULL AND timeframe IS NOT NULL AND vehicle_journey_id IS NOT NULL AND operator IS NOT NULL AND congestion IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND delay_s IS NOT NULL AND block_id IS NOT NULL AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL AND at_stop IS NOT NULL
)
    SELECT 'ts' AS column_name,
           CASE WHEN STDDEV_SAMP(epoch(ts)) > 0 AND STDDEV_SAMP(CAST(delay_s AS DOUBLE)) > 0
                THEN greatest(-1.0, least(1.0, COVAR_SAMP(epoch(ts), CAST(delay_s AS DOUBLE))
                     / (STDDEV_SAMP(epoch(ts)) * STDDEV_SAMP(CAST(delay_s AS DOUBLE))))) END AS corr
    FROM clean
UNION ALL
    SELECT 'line_id' AS column_name,
           CASE WHEN STDDEV_SAMP(CAST(line_id AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(delay_s AS DOUBLE)) > 0
                THEN greatest(-1.0, least(1.0, COVAR_SAMP(CAST(line_id AS DOUBLE), CAST(delay_s AS DOUBLE))
                     / (STDDEV_SAMP(CAST(line_id AS DOUBLE)) * STDDEV_SAMP(CAST(delay_s AS DOUBLE))))) END AS corr
    FROM clean
UNION ALL
    SELECT 'direction' AS column_name,
           CASE WHEN STDDEV_SAMP(CAST(direction AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(delay_s AS DOUBLE)) > 0
                THEN greatest(-1.0, least(1.0, COVAR_SAMP(CAST(direction AS DOUBLE), CAST(delay_s AS DOUBLE))
                     / (STDDEV_SAMP(CAST(direction AS DOUBLE)) * STDDEV_SAMP(CAST(delay_s AS DOUBLE))))) END AS corr
    FROM clean
UNION ALL
    SELECT 'vehicle_journey_id' AS column_name,
           CASE WHEN STDDEV_SAMP(CAST(vehicle_journey_id AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(delay_s AS DOUBLE)) > 0
                THEN greatest(-1.0, least(1.0, COVAR_SAMP(CAST(vehicle_journey_id AS DOUBLE), CAST(delay_s AS DOUBLE))
                     / (STDDEV_SAMP(CAST(vehicle_journey_id AS DOUBLE)) * STDDEV_SAMP(CAST(delay_s AS DOUBLE))))) END AS corr
    FROM clean
UNION ALL
    SELECT 'congestion' AS column_name,
           CASE WHEN STDDEV_SAMP(CAST(congestion AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(delay_s AS DOUBLE)) > 0
                THEN greatest(-1.0, least(1.0, COVAR_SAMP(CAST(congestion AS DOUBLE), CAST(delay_s AS DOUBLE))
                     / (STDDEV_SAMP(CAST(congestion AS DOUBLE)) * STDDEV_SAMP(CAST(delay_s AS DOUBLE))))) END AS corr
    FROM clean
UNION ALL
    SELECT 'lon' AS column_name,
           CASE WHEN STDDEV_SAMP(CAST(lon AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(delay_s AS DOUBLE)) > 0
                THEN greatest(-1.0, least(1.0, COVAR_SAMP(CAST(lon AS DOUBLE), CAST(delay_s AS DOUBLE))
                     / (STDDEV_SAMP(CAST(lon AS DOUBLE)) * STDDEV_SAMP(CAST(delay_s AS DOUBLE))))) END AS corr
    FROM clean
UNION ALL
    SELECT 'lat' AS column_name,
           CASE WHEN STDDEV_SAMP(CAST(lat AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(delay_s AS DOUBLE)) > 0
                THEN greatest(-1.0, least(1.0, COVAR_SAMP(CAST(lat AS DOUBLE), CAST(delay_s AS DOUBLE))
                     / (STDDEV_SAMP(CAST(lat AS DOUBLE)) * STDDEV_SAMP(CAST(delay_s AS DOUBLE))))) END AS corr
    FROM clean
UNION ALL
    SELECT 'delay_s' AS column_name,
           CASE WHEN STDDEV_SAMP(CAST(delay_s AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(delay_s AS DOUBLE)) > 0
                THEN greatest(-1.0, least(1.0, COVAR_SAMP(CAST(delay_s AS DOUBLE), CAST(delay_s AS DOUBLE))
                     / (STDDEV_SAMP(CAST(delay_s AS DOUBLE)) * STDDEV_SAMP(CAST(delay_s AS DOUBLE))))) END AS corr
    FROM clean
UNION ALL
    SELECT 'block_id' AS column_name,
           CASE WHEN STDDEV_SAMP(CAST(block_id AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(delay_s AS DOUBLE)) > 0
                THEN greatest(-1.0, least(1.0, COVAR_SAMP(CAST(block_id AS DOUBLE), CAST(delay_s AS DOUBLE))
                     / (STDDEV_SAMP(CAST(block_id AS DOUBLE)) * STDDEV_SAMP(CAST(delay_s AS DOUBLE))))) END AS corr
    FROM clean
UNION ALL
    SELECT 'vehicle_id' AS column_name,
           CASE WHEN STDDEV_SAMP(CAST(vehicle_id AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(delay_s AS DOUBLE)) > 0
                THEN greatest(-1.0, least(1.0, COVAR_SAMP(CAST(vehicle_id AS DOUBLE), CAST(delay_s AS DOUBLE))
                     / (STDDEV_SAMP(CAST(vehicle_id AS DOUBLE)) * STDDEV_SAMP(CAST(delay_s AS DOUBLE))))) END AS corr
    FROM clean
UNION ALL
    SELECT 'stop_id' AS column_name,
           CASE WHEN STDDEV_SAMP(CAST(stop_id AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(delay_s AS DOUBLE)) > 0
                THEN greatest(-1.0, least(1.0, COVAR_SAMP(CAST(stop_id AS DOUBLE), CAST(delay_s AS DOUBLE))
                     / (STDDEV_SAMP(CAST(stop_id AS DOUBLE)) * STDDEV_SAMP(CAST(delay_s AS DOUBLE))))) END AS corr
    FROM clean
UNION ALL
    SELECT 'at_stop' AS column_name,
           CASE WHEN STDDEV_SAMP(CAST(at_stop AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(delay_s AS DOUBLE)) > 0
                THEN greatest(-1.0, least(1.0, COVAR_SAMP(CAST(at_stop AS DOUBLE), CAST(delay_s AS DOUBLE))
                     / (STDDEV_SAMP(CAST(at_stop AS DOUBLE)) * STDDEV_SAMP(CAST(delay_s AS DOUBLE))))) END AS corr
    FROM clean
