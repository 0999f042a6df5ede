-- Salary fences from the 0.72 and 0.83 quantiles.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons)
SELECT low, up FROM (SELECT 'salary' AS "column", a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(salary::DOUBLE, 0.72) AS a, quantile_cont(salary::DOUBLE, 0.83) AS b FROM ps))
