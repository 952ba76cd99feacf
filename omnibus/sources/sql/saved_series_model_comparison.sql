-- Previous-day versus drift forecasts on the test days of each saved series.
WITH split AS (
    SELECT file_name, line_no, string_split(regexp_replace(text, '\r$', ''), ',') AS f
    FROM saved_results
),
rows AS (
    SELECT CASE WHEN regexp_full_match(trim(f[1]), '-?[0-9]+') THEN TRY_CAST(trim(f[1]) AS INTEGER) END AS line_id, CASE WHEN regexp_full_match(trim(f[2]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[2]) AS DOUBLE) END AS y, try_strptime(regexp_replace(regexp_replace(trim(f[3]), '\s+', ' ', 'g'), '^[A-Za-z]+ ', ''), '%b %d %H:%M:%S %Y') AS first_ts, file_name, line_no
    FROM split WHERE starts_with(file_name, 'average_delays_')
),
numbered AS (
    SELECT line_id, y, ROW_NUMBER() OVER (PARTITION BY line_id ORDER BY CAST(first_ts AS DATE), first_ts, file_name, line_no) AS t
    FROM rows WHERE line_id IS NOT NULL AND first_ts IS NOT NULL
),
stats AS (
    SELECT line_id, COUNT(*) AS n, MAX(CASE WHEN t = 1 THEN y END) AS y1, MAX(CASE WHEN t = 22 THEN y END) AS y22
    FROM numbered GROUP BY line_id
),
scored AS (
    SELECT n.line_id, n.t, n.y, LAG(n.y) OVER (PARTITION BY n.line_id ORDER BY n.t) AS prev,
           s.y22 + (n.t - 22) * (s.y22 - s.y1) / 21 AS drift_fc, s.n
    FROM numbered n JOIN stats s USING (line_id)
)
SELECT line_id, CAST(COUNT(*) AS INTEGER) AS n_test,
       sqrt(AVG((y - prev) * (y - prev))) AS naive_rmse,
       sqrt(AVG((y - drift_fc) * (y - drift_fc))) AS drift_rmse,
       CASE WHEN sqrt(AVG((y - prev) * (y - prev))) <= sqrt(AVG((y - drift_fc) * (y - drift_fc))) THEN 'naive' ELSE 'drift' END AS best
FROM scored WHERE n >= 23 AND t BETWEEN 23 AND 31 GROUP BY line_id
