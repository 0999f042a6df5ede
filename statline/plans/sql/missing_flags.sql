-- One row per record and column that has missing values: 1 where missing.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons), recs AS (SELECT DISTINCT * FROM ps)
SELECT record_id, 'record_id' AS "column", (CASE WHEN record_id IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(record_id) FROM ps) > 0
UNION ALL
SELECT record_id, 'player_id' AS "column", (CASE WHEN player_id IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(player_id) FROM ps) > 0
UNION ALL
SELECT record_id, 'season' AS "column", (CASE WHEN season IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(season) FROM ps) > 0
UNION ALL
SELECT record_id, 'team_code' AS "column", (CASE WHEN team_code IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(team_code) FROM ps) > 0
UNION ALL
SELECT record_id, 'league' AS "column", (CASE WHEN league IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(league) FROM ps) > 0
UNION ALL
SELECT record_id, 'division' AS "column", (CASE WHEN division IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(division) FROM ps) > 0
UNION ALL
SELECT record_id, 'at_bat' AS "column", (CASE WHEN at_bat IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(at_bat) FROM ps) > 0
UNION ALL
SELECT record_id, 'hits' AS "column", (CASE WHEN hits IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(hits) FROM ps) > 0
UNION ALL
SELECT record_id, 'hm_run' AS "column", (CASE WHEN hm_run IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(hm_run) FROM ps) > 0
UNION ALL
SELECT record_id, 'runs' AS "column", (CASE WHEN runs IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(runs) FROM ps) > 0
UNION ALL
SELECT record_id, 'rbi' AS "column", (CASE WHEN rbi IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(rbi) FROM ps) > 0
UNION ALL
SELECT record_id, 'walks' AS "column", (CASE WHEN walks IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(walks) FROM ps) > 0
UNION ALL
SELECT record_id, 'years' AS "column", (CASE WHEN years IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(years) FROM ps) > 0
UNION ALL
SELECT record_id, 'c_at_bat' AS "column", (CASE WHEN c_at_bat IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(c_at_bat) FROM ps) > 0
UNION ALL
SELECT record_id, 'c_hits' AS "column", (CASE WHEN c_hits IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(c_hits) FROM ps) > 0
UNION ALL
SELECT record_id, 'c_hm_run' AS "column", (CASE WHEN c_hm_run IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(c_hm_run) FROM ps) > 0
UNION ALL
SELECT record_id, 'c_runs' AS "column", (CASE WHEN c_runs IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(c_runs) FROM ps) > 0
UNION ALL
SELECT record_id, 'c_rbi' AS "column", (CASE WHEN c_rbi IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(c_rbi) FROM ps) > 0
UNION ALL
SELECT record_id, 'c_walks' AS "column", (CASE WHEN c_walks IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(c_walks) FROM ps) > 0
UNION ALL
SELECT record_id, 'put_outs' AS "column", (CASE WHEN put_outs IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(put_outs) FROM ps) > 0
UNION ALL
SELECT record_id, 'assists' AS "column", (CASE WHEN assists IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(assists) FROM ps) > 0
UNION ALL
SELECT record_id, 'errors' AS "column", (CASE WHEN errors IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(errors) FROM ps) > 0
UNION ALL
SELECT record_id, 'salary' AS "column", (CASE WHEN salary IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(salary) FROM ps) > 0
UNION ALL
SELECT record_id, 'new_league' AS "column", (CASE WHEN new_league IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(new_league) FROM ps) > 0
UNION ALL
SELECT record_id, 'all_star' AS "column", (CASE WHEN all_star IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(all_star) FROM ps) > 0
UNION ALL
SELECT record_id, 'source' AS "column", (CASE WHEN source IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(source) FROM ps) > 0
UNION ALL
SELECT record_id, 'note' AS "column", (CASE WHEN note IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(note) FROM ps) > 0
UNION ALL
SELECT record_id, 'loaded_at' AS "column", (CASE WHEN loaded_at IS NULL THEN 1 ELSE 0 END)::INTEGER AS flag FROM recs WHERE (SELECT count(*) - count(loaded_at) FROM ps) > 0
