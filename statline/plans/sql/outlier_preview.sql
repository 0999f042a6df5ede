-- Salary outliers by median-based fences: first five by record id if more than ten, else all.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons), recs AS (SELECT DISTINCT * FROM ps), f AS (SELECT low, up FROM (SELECT 'salary' AS "column", a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(salary::DOUBLE, 0.5) AS a, quantile_cont(salary::DOUBLE, 0.95) AS b FROM ps))),
o AS (SELECT record_id, salary FROM recs, f WHERE salary < low OR salary > up)
SELECT record_id, salary FROM o
WHERE (SELECT count(*) FROM o) <= 10 OR record_id IN (SELECT record_id FROM o ORDER BY record_id LIMIT 5)
