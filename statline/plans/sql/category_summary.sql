-- Count and percent of all rows for each level of the categorical columns.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons)
SELECT 'league' AS "column", league AS level, count(*)::BIGINT AS n, 100.0 * count(*) / (SELECT count(*) FROM ps) AS percent FROM ps WHERE league IS NOT NULL GROUP BY league
UNION ALL
SELECT 'division' AS "column", division AS level, count(*)::BIGINT AS n, 100.0 * count(*) / (SELECT count(*) FROM ps) AS percent FROM ps WHERE division IS NOT NULL GROUP BY division
UNION ALL
SELECT 'new_league' AS "column", new_league AS level, count(*)::BIGINT AS n, 100.0 * count(*) / (SELECT count(*) FROM ps) AS percent FROM ps WHERE new_league IS NOT NULL GROUP BY new_league
UNION ALL
SELECT 'source' AS "column", source AS level, count(*)::BIGINT AS n, 100.0 * count(*) / (SELECT count(*) FROM ps) AS percent FROM ps WHERE source IS NOT NULL GROUP BY source
