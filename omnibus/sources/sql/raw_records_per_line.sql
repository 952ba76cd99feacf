-- Lines per exact text of the second field; empty, null and numbers stay apart.
WITH split AS (SELECT string_split(regexp_replace(text, '\r$', ''), ',') AS f FROM feed_lines)
SELECT f[2] AS line_text, COUNT(*) AS n_lines FROM split WHERE len(f) >= 2 GROUP BY f[2]
