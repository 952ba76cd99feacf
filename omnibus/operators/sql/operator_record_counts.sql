-- Rows whose operator contains KV, and rows whose operator is KV.
SELECT 'KV' AS code,
       COUNT(*) FILTER (WHERE contains(operator, 'KV')) AS n_contains,
       COUNT(*) FILTER (WHERE operator = 'KV') AS n_exact
FROM pings
