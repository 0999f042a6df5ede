-- Home runs per at bat for each record; null when at bats are 0 or missing.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons), recs AS (SELECT DISTINCT * FROM ps)
SELECT record_id, CASE WHEN at_bat <> 0 THEN hm_run::DOUBLE / at_bat::DOUBLE END AS hit_rate FROM recs
