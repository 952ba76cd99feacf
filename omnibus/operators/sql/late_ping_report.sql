-- Reports whose UTC date differs from the date of the file that delivered them.
WITH tagged AS (
    SELECT source_file, CAST(timezone('UTC', ts) AS DATE) AS service_date, CAST(strptime(regexp_extract(source_file, '^[^.]*\.(\d{8})', 1), '%Y%m%d') AS DATE) AS file_date
    FROM pings WHERE ts IS NOT NULL
)
SELECT source_file, service_date, file_date, COUNT(*) AS n_rows
FROM tagged WHERE service_date IS DISTINCT FROM file_date
GROUP BY source_file, service_date, file_date
