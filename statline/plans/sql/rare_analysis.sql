-- Per categorical column: levels, and per level its count, share of all rows and mean salary.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons)
SELECT 'league' AS "column", count(*) OVER ()::BIGINT AS n_levels, level, n, ratio, mean_salary FROM (SELECT league AS level, count(*)::BIGINT AS n, count(*) / (SELECT count(*) FROM ps)::DOUBLE AS ratio, avg(salary) AS mean_salary FROM ps WHERE league IS NOT NULL GROUP BY league)
UNION ALL
SELECT 'division' AS "column", count(*) OVER ()::BIGINT AS n_levels, level, n, ratio, mean_salary FROM (SELECT division AS level, count(*)::BIGINT AS n, count(*) / (SELECT count(*) FROM ps)::DOUBLE AS ratio, avg(salary) AS mean_salary FROM ps WHERE division IS NOT NULL GROUP BY division)
UNION ALL
SELECT 'new_league' AS "column", count(*) OVER ()::BIGINT AS n_levels, level, n, ratio, mean_salary FROM (SELECT new_league AS level, count(*)::BIGINT AS n, count(*) / (SELECT count(*) FROM ps)::DOUBLE AS ratio, avg(salary) AS mean_salary FROM ps WHERE new_league IS NOT NULL GROUP BY new_league)
UNION ALL
SELECT 'source' AS "column", count(*) OVER ()::BIGINT AS n_levels, level, n, ratio, mean_salary FROM (SELECT source AS level, count(*)::BIGINT AS n, count(*) / (SELECT count(*) FROM ps)::DOUBLE AS ratio, avg(salary) AS mean_salary FROM ps WHERE source IS NOT NULL GROUP BY source)
UNION ALL
SELECT 'team_code' AS "column", count(*) OVER ()::BIGINT AS n_levels, level, n, ratio, mean_salary FROM (SELECT team_code AS level, count(*)::BIGINT AS n, count(*) / (SELECT count(*) FROM ps)::DOUBLE AS ratio, avg(salary) AS mean_salary FROM ps WHERE team_code IS NOT NULL GROUP BY team_code)
