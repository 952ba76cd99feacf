-- Raw records per line; missing lines form one group.
SELECT line_id, COUNT(*) AS n_records FROM pings GROUP BY line_id
