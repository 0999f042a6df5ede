-- Records whose salary is outside the quartile fences floored at zero.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons), recs AS (SELECT DISTINCT * FROM ps), f AS (SELECT low, up FROM (SELECT 'salary' AS "column", greatest(a - 1.5 * (b - a), 0) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(salary::DOUBLE, 0.25) AS a, quantile_cont(salary::DOUBLE, 0.75) AS b FROM ps)))
SELECT record_id, salary, CASE WHEN salary < low THEN 'low' ELSE 'high' END AS side FROM recs, f WHERE salary < low OR salary > up
