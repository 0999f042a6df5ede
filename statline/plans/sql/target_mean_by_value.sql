-- Mean salary per stored value of selected columns.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons)
SELECT 'league' AS "column", CAST(league AS VARCHAR) AS value, avg(salary) AS mean_salary FROM ps WHERE league IS NOT NULL GROUP BY league
UNION ALL
SELECT 'division' AS "column", CAST(division AS VARCHAR) AS value, avg(salary) AS mean_salary FROM ps WHERE division IS NOT NULL GROUP BY division
UNION ALL
SELECT 'new_league' AS "column", CAST(new_league AS VARCHAR) AS value, avg(salary) AS mean_salary FROM ps WHERE new_league IS NOT NULL GROUP BY new_league
UNION ALL
SELECT 'all_star' AS "column", CAST(all_star AS VARCHAR) AS value, avg(salary) AS mean_salary FROM ps WHERE all_star IS NOT NULL GROUP BY all_star
UNION ALL
SELECT 'years' AS "column", CAST(years AS VARCHAR) AS value, avg(salary) AS mean_salary FROM ps WHERE years IS NOT NULL GROUP BY years
