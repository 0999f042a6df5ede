-- 0-based rank of each league, division and new league value among the sorted levels.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons), recs AS (SELECT DISTINCT * FROM ps),
l_league AS (SELECT league AS v, (row_number() OVER (ORDER BY league) - 1)::INTEGER AS code FROM (SELECT DISTINCT league FROM recs WHERE league IS NOT NULL)),
l_division AS (SELECT division AS v, (row_number() OVER (ORDER BY division) - 1)::INTEGER AS code FROM (SELECT DISTINCT division FROM recs WHERE division IS NOT NULL)),
l_new_league AS (SELECT new_league AS v, (row_number() OVER (ORDER BY new_league) - 1)::INTEGER AS code FROM (SELECT DISTINCT new_league FROM recs WHERE new_league IS NOT NULL))
SELECT recs.record_id, l_league.code AS league_num, l_division.code AS division_num, l_new_league.code AS new_league_num FROM recs LEFT JOIN l_league ON l_league.v = recs.league LEFT JOIN l_division ON l_division.v = recs.division LEFT JOIN l_new_league ON l_new_league.v = recs.new_league
