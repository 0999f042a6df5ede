-- Text levels rarer than one percent of rows replaced by 'Rare'; one row per record.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons), recs AS (SELECT DISTINCT * FROM ps)
SELECT record_id, CASE WHEN team_code IS NULL THEN NULL WHEN team_code IN (SELECT team_code FROM ps WHERE team_code IS NOT NULL GROUP BY team_code HAVING NOT (count(*) / (SELECT count(*) FROM ps)::DOUBLE < 0.01)) THEN team_code ELSE 'Rare' END AS team_code, CASE WHEN league IS NULL THEN NULL WHEN league IN (SELECT league FROM ps WHERE league IS NOT NULL GROUP BY league HAVING NOT (count(*) / (SELECT count(*) FROM ps)::DOUBLE < 0.01)) THEN league ELSE 'Rare' END AS league, CASE WHEN division IS NULL THEN NULL WHEN division IN (SELECT division FROM ps WHERE division IS NOT NULL GROUP BY division HAVING NOT (count(*) / (SELECT count(*) FROM ps)::DOUBLE < 0.01)) THEN division ELSE 'Rare' END AS division, CASE WHEN new_league IS NULL THEN NULL WHEN new_league IN (SELECT new_league FROM ps WHERE new_league IS NOT NULL GROUP BY new_league HAVING NOT (count(*) / (SELECT count(*) FROM ps)::DOUBLE < 0.01)) THEN new_league ELSE 'Rare' END AS new_league, CASE WHEN source IS NULL THEN NULL WHEN source IN (SELECT source FROM ps WHERE source IS NOT NULL GROUP BY source HAVING NOT (count(*) / (SELECT count(*) FROM ps)::DOUBLE < 0.01)) THEN source ELSE 'Rare' END AS source, CASE WHEN note IS NULL THEN NULL WHEN note IN (SELECT note FROM ps WHERE note IS NOT NULL GROUP BY note HAVING NOT (count(*) / (SELECT count(*) FROM ps)::DOUBLE < 0.01)) THEN note ELSE 'Rare' END AS note FROM recs
