-- The load log: per feed file, lines loaded and lines quarantined.
WITH split AS (
    SELECT file_name, line_no, text, string_split(regexp_replace(text, '\r$', ''), ',') AS f
    FROM feed_lines
),
typed AS (
    SELECT file_name, line_no, text, f, len(f) AS n_fields,
           CASE WHEN (f[1] <> '' AND f[1] <> 'null') AND regexp_full_match(f[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN make_timestamp(TRY_CAST(round(TRY_CAST(f[1] AS DOUBLE)) AS BIGINT)) END AS ts,
           CASE WHEN (f[2] <> '' AND f[2] <> 'null') AND regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS line_id,
           CASE WHEN (f[3] <> '' AND f[3] <> 'null') AND regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS direction,
           CASE WHEN (f[4] <> '' AND f[4] <> 'null') THEN f[4] END AS journey_pattern_id,
           CASE WHEN (f[5] <> '' AND f[5] <> 'null') THEN f[5] END AS timeframe,
           CASE WHEN (f[6] <> '' AND f[6] <> 'null') AND regexp_full_match(f[6], '-?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS vehicle_journey_id,
           CASE WHEN (f[7] <> '' AND f[7] <> 'null') THEN f[7] END AS operator,
           CASE WHEN (f[8] <> '' AND f[8] <> 'null') AND regexp_full_match(f[8], '-?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS congestion,
           CASE WHEN (f[9] <> '' AND f[9] <> 'null') AND regexp_full_match(f[9], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[9] AS DOUBLE)) THEN TRY_CAST(f[9] AS DOUBLE) END AS lon,
           CASE WHEN (f[10] <> '' AND f[10] <> 'null') AND regexp_full_match(f[10], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f[10] AS DOUBLE)) THEN TRY_CAST(f[10] AS DOUBLE) END AS lat,
           CASE WHEN (f[11] <> '' AND f[11] <> 'null') AND regexp_full_match(f[11], '-?[0-9]+') THEN TRY_CAST(f[11] AS INTEGER) END AS delay_s,
           CASE WHEN (f[12] <> '' AND f[12] <> 'null') AND regexp_full_match(f[12], '-?[0-9]+') THEN TRY_CAST(f[12] AS BIGINT) END AS block_id,
           CASE WHEN (f[13] <> '' AND f[13] <> 'null') AND regexp_full_match(f[13], '-?[0-9]+') THEN TRY_CAST(f[13] AS BIGINT) END AS vehicle_id,
           CASE WHEN (f[14] <> '' AND f[14] <> 'null') AND regexp_full_match(f[14], '-?[0-9]+') THEN TRY_CAST(f[14] AS INTEGER) END AS stop_id,
           CASE WHEN (f[15] <> '' AND f[15] <> 'null') AND regexp_full_match(f[15], '-?[0-9]+') THEN TRY_CAST(f[15] AS INTEGER) END AS at_stop,
           CASE WHEN len(f) = 15 THEN CASE WHEN f[1] = '' OR f[1] = 'null' THEN 1 ELSE 0 END + CASE WHEN f[2] = '' OR f[2] = 'null' THEN 1 ELSE 0 END + CASE WHEN f[3] = '' OR f[3] = 'null' THEN 1 ELSE 0 END + CASE WHEN f[4] = '' OR f[4] = 'null' THEN 1 ELSE 0 END + CASE WHEN f[5] = '' OR f[5] = 'null' THEN 1 ELSE 0 END + CASE WHEN f[6] = '' OR f[6] = 'null' THEN 1 ELSE 0 END + CASE WHEN f[7] = '' OR f[7] = 'null' THEN 1 ELSE 0 END + CASE WHEN f[8] = '' OR f[8] = 'null' THEN 1 ELSE 0 END + CASE WHEN f[9] = '' OR f[9] = 'null' THEN 1 ELSE 0 END + CASE WHEN f[10] = '' OR f[10] = 'null' THEN 1 ELSE 0 END + CASE WHEN f[11] = '' OR f[11] = 'null' THEN 1 ELSE 0 END + CASE WHEN f[12] = '' OR f[12] = 'null' THEN 1 ELSE 0 END + CASE WHEN f[13] = '' OR f[13] = 'null' THEN 1 ELSE 0 END + CASE WHEN f[14] = '' OR f[14] = 'null' THEN 1 ELSE 0 END + CASE WHEN f[15] = '' OR f[15] = 'null' THEN 1 ELSE 0 END END AS n_missing
    FROM split
),
parsed AS (
    SELECT *, CASE WHEN n_fields <> 15 THEN 'field_count'
                   WHEN NOT ((f[1] = '' OR f[1] = 'null' OR ts IS NOT NULL) AND (f[2] = '' OR f[2] = 'null' OR line_id IS NOT NULL) AND (f[3] = '' OR f[3] = 'null' OR direction IS NOT NULL) AND (f[4] = '' OR f[4] = 'null' OR journey_pattern_id IS NOT NULL) AND (f[5] = '' OR f[5] = 'null' OR timeframe IS NOT NULL) AND (f[6] = '' OR f[6] = 'null' OR vehicle_journey_id IS NOT NULL) AND (f[7] = '' OR f[7] = 'null' OR operator IS NOT NULL) AND (f[8] = '' OR f[8] = 'null' OR congestion IS NOT NULL) AND (f[9] = '' OR f[9] = 'null' OR lon IS NOT NULL) AND (f[10] = '' OR f[10] = 'null' OR lat IS NOT NULL) AND (f[11] = '' OR f[11] = 'null' OR delay_s IS NOT NULL) AND (f[12] = '' OR f[12] = 'null' OR block_id IS NOT NULL) AND (f[13] = '' OR f[13] = 'null' OR vehicle_id IS NOT NULL) AND (f[14] = '' OR f[14] = 'null' OR stop_id IS NOT NULL) AND (f[15] = '' OR f[15] = 'null' OR at_stop IS NOT NULL)) THEN 'bad_value' END AS reason
    FROM typed
)
SELECT file_name, COUNT(*) FILTER (WHERE reason IS NULL) AS n_loaded,
       COUNT(*) FILTER (WHERE reason IS NOT NULL) AS n_quarantined
FROM parsed GROUP BY file_name
