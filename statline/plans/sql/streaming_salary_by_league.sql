-- Per stored league value: distinct records, present salaries and their mean.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons), recs AS (SELECT DISTINCT * FROM ps)
SELECT league, count(*)::BIGINT AS n_records, count(salary)::BIGINT AS n_salary, avg(salary) AS mean_salary FROM recs WHERE league IS NOT NULL GROUP BY league
