-- Saved delay series and feature files with ctime texts parsed back.
WITH split AS (
    SELECT file_name, line_no, string_split(regexp_replace(text, '\r$', ''), ',') AS f
    FROM saved_results
),
rows AS (
    SELECT file_name, line_no, f, starts_with(file_name, 'average_delays_') AS is_series FROM split
    WHERE starts_with(file_name, 'average_delays_') OR starts_with(file_name, 'features_')
)
SELECT file_name, line_no, CASE WHEN regexp_full_match(trim(f[1]), '-?[0-9]+') THEN TRY_CAST(trim(f[1]) AS INTEGER) END AS line_id,
       CASE WHEN is_series THEN CASE WHEN regexp_full_match(trim(f[2]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[2]) AS DOUBLE) END ELSE CASE WHEN regexp_full_match(trim(f[4]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[4]) AS DOUBLE) END END AS avg_delay,
       CASE WHEN NOT is_series THEN CASE WHEN regexp_full_match(trim(f[2]), '-?[0-9]+') THEN TRY_CAST(trim(f[2]) AS BIGINT) END END AS n_congestions,
       CASE WHEN NOT is_series THEN CASE WHEN regexp_full_match(trim(f[3]), '-?[0-9]+') THEN TRY_CAST(trim(f[3]) AS BIGINT) END END AS n_stop_events,
       CASE WHEN is_series THEN try_strptime(regexp_replace(regexp_replace(trim(f[3]), '\s+', ' ', 'g'), '^[A-Za-z]+ ', ''), '%b %d %H:%M:%S %Y') ELSE try_strptime(regexp_replace(regexp_replace(trim(f[5]), '\s+', ' ', 'g'), '^[A-Za-z]+ ', ''), '%b %d %H:%M:%S %Y') END AS first_ts,
       CAST(CASE WHEN is_series THEN try_strptime(regexp_replace(regexp_replace(trim(f[3]), '\s+', ' ', 'g'), '^[A-Za-z]+ ', ''), '%b %d %H:%M:%S %Y') ELSE try_strptime(regexp_replace(regexp_replace(trim(f[5]), '\s+', ' ', 'g'), '^[A-Za-z]+ ', ''), '%b %d %H:%M:%S %Y') END AS DATE) AS service_date
FROM rows
