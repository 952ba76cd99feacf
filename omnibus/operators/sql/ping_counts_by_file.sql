-- Per feed file: rows, rows without time, time range and UTC dates covered.
SELECT source_file, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE ts IS NULL) AS n_null_ts,
       timezone('UTC', MIN(ts)) AS min_ts, timezone('UTC', MAX(ts)) AS max_ts,
       COUNT(DISTINCT CAST(timezone('UTC', ts) AS DATE)) AS n_dates
FROM pings GROUP BY source_file
