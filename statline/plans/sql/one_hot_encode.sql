-- Long one-hot form of league, division and new league without the first sorted level.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons), recs AS (SELECT DISTINCT * FROM ps)
SELECT recs.record_id, 'league' AS "column", lv.v AS level, coalesce((recs.league = lv.v)::INTEGER, 0) AS indicator FROM recs CROSS JOIN (SELECT v FROM (SELECT league AS v, row_number() OVER (ORDER BY league) AS k FROM (SELECT DISTINCT league FROM recs WHERE league IS NOT NULL)) WHERE k > 1) lv
UNION ALL
SELECT recs.record_id, 'division' AS "column", lv.v AS level, coalesce((recs.division = lv.v)::INTEGER, 0) AS indicator FROM recs CROSS JOIN (SELECT v FROM (SELECT division AS v, row_number() OVER (ORDER BY division) AS k FROM (SELECT DISTINCT division FROM recs WHERE division IS NOT NULL)) WHERE k > 1) lv
UNION ALL
SELECT recs.record_id, 'new_league' AS "column", lv.v AS level, coalesce((recs.new_league = lv.v)::INTEGER, 0) AS indicator FROM recs CROSS JOIN (SELECT v FROM (SELECT new_league AS v, row_number() OVER (ORDER BY new_league) AS k FROM (SELECT DISTINCT new_league FROM recs WHERE new_league IS NOT NULL)) WHERE k > 1) lv
