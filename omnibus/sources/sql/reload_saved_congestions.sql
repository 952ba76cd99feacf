-- Saved congestion instants, times in scientific notation (year 2024 for labels).
WITH split AS (
    SELECT file_name, line_no, string_split(regexp_replace(text, '\r$', ''), ',') AS f
    FROM saved_results
)
SELECT file_name, line_no, CASE WHEN regexp_full_match(trim(f[1]), '-?[0-9]+') THEN TRY_CAST(trim(f[1]) AS INTEGER) END AS line_id,
       CASE WHEN regexp_full_match(trim(f[2]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN make_timestamp(TRY_CAST(round(TRY_CAST(trim(f[2]) AS DOUBLE)) AS BIGINT)) END AS ts,
       CAST(try_strptime(regexp_replace(trim(f[3]), '[\s-]+', ' ', 'g') || ' 2024', '%b %d %Y') AS DATE) AS service_date, f[4] AS weekday
FROM split WHERE file_name = 'congestions.csv'
