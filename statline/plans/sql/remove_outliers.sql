-- Every stored row whose salary is not outside the median-based fences; missing salaries kept.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons), f AS (SELECT low, up FROM (SELECT 'salary' AS "column", a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(salary::DOUBLE, 0.5) AS a, quantile_cont(salary::DOUBLE, 0.95) AS b FROM ps)))
SELECT record_id, salary FROM ps, f WHERE salary IS NULL OR (salary >= low AND salary <= up)
