-- The five smallest and five largest records by record id.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons), recs AS (SELECT DISTINCT * FROM ps)
SELECT * FROM (SELECT 'head' AS "end", record_id, player_id, season, salary FROM recs ORDER BY record_id LIMIT 5)
UNION ALL
SELECT * FROM (SELECT 'tail' AS "end", record_id, player_id, season, salary FROM recs ORDER BY record_id DESC LIMIT 5)
