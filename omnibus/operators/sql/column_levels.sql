-- Levels of operator and direction with their row counts; NULL is a level.
WITH long AS (
    SELECT 'operator' AS column_name, operator AS level FROM pings
    UNION ALL
    SELECT 'direction', CAST(direction AS VARCHAR) FROM pings
),
levels AS (SELECT column_name, level, COUNT(*) AS n_rows FROM long GROUP BY column_name, level)
SELECT column_name, level, n_rows, COUNT(*) OVER (PARTITION BY column_name) AS n_levels FROM levels
