-- Rare club codes grouped as 'Rare', then one-hot encoded without the first sorted level.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons), recs AS (SELECT DISTINCT * FROM ps),
r AS (SELECT record_id, CASE WHEN team_code IS NULL THEN NULL WHEN team_code IN (SELECT team_code FROM ps WHERE team_code IS NOT NULL GROUP BY team_code HAVING NOT (count(*) / (SELECT count(*) FROM ps)::DOUBLE < 0.01)) THEN team_code ELSE 'Rare' END AS team_code FROM recs),
lv AS (SELECT v FROM (SELECT team_code AS v, row_number() OVER (ORDER BY team_code) AS k FROM (SELECT DISTINCT team_code FROM r WHERE team_code IS NOT NULL)) WHERE k > 1)
SELECT r.record_id, lv.v AS level, coalesce((r.team_code = lv.v)::INTEGER, 0) AS indicator FROM r CROSS JOIN lv
