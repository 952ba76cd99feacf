-- Least squares of mean delay on congestion and stop-event counts of the saved feature files.
-- Normal equations for y = b0 + b1 a + b2 b, solved by Cramer's rule.
WITH split AS (
    SELECT file_name, line_no, string_split(regexp_replace(text, '\r$', ''), ',') AS f
    FROM saved_results
),
xy AS (
    SELECT CAST(CASE WHEN regexp_full_match(trim(f[2]), '-?[0-9]+') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS DOUBLE) AS a, CAST(CASE WHEN regexp_full_match(trim(f[3]), '-?[0-9]+') THEN TRY_CAST(trim(f[3]) AS BIGINT) END AS DOUBLE) AS b, CASE WHEN regexp_full_match(trim(f[4]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS y
    FROM split WHERE starts_with(file_name, 'features_')
),
s AS (
    SELECT COUNT(*) AS n, SUM(a) AS sa, SUM(b) AS sb, SUM(a * a) AS saa, SUM(a * b) AS sab, SUM(b * b) AS sbb,
           SUM(y) AS sy, SUM(a * y) AS say, SUM(b * y) AS sby
    FROM xy
),
det AS (
    SELECT *,
           n * (saa * sbb - sab * sab) - sa * (sa * sbb - sab * sb) + sb * (sa * sab - saa * sb) AS d,
           sy * (saa * sbb - sab * sab) - sa * (say * sbb - sab * sby) + sb * (say * sab - saa * sby) AS d0,
           n * (say * sbb - sby * sab) - sy * (sa * sbb - sab * sb) + sb * (sa * sby - say * sb) AS d1,
           n * (saa * sby - sab * say) - sa * (sa * sby - say * sb) + sy * (sa * sab - saa * sb) AS d2
    FROM s
),
coef AS (
    SELECT n, CASE WHEN abs(d) > 1e-9 * greatest(1, abs(n * saa * sbb)) THEN d0 / d END AS b0,
           CASE WHEN abs(d) > 1e-9 * greatest(1, abs(n * saa * sbb)) THEN d1 / d END AS b1,
           CASE WHEN abs(d) > 1e-9 * greatest(1, abs(n * saa * sbb)) THEN d2 / d END AS b2
    FROM det
)
SELECT b0 AS intercept, b1 AS coef_congestions, b2 AS coef_stop_events, n AS n_rows,
       CASE WHEN b0 IS NOT NULL THEN (SELECT sqrt(AVG((y - (b0 + b1 * a + b2 * b)) * (y - (b0 + b1 * a + b2 * b)))) FROM xy) END AS rmse
FROM coef
