-- Role of each column from its type and exact distinct count (cat_th 10, car_th 20).
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons)
SELECT 'record_id' AS "column", CASE WHEN count(DISTINCT record_id) < 10 THEN 'numeric_categorical' ELSE 'numeric' END AS role, count(DISTINCT record_id)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'player_id' AS "column", CASE WHEN count(DISTINCT player_id) < 10 THEN 'numeric_categorical' ELSE 'numeric' END AS role, count(DISTINCT player_id)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'season' AS "column", CASE WHEN count(DISTINCT season) < 10 THEN 'numeric_categorical' ELSE 'numeric' END AS role, count(DISTINCT season)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'team_code' AS "column", CASE WHEN count(DISTINCT team_code) > 20 THEN 'cardinal' ELSE 'categorical' END AS role, count(DISTINCT team_code)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'league' AS "column", CASE WHEN count(DISTINCT league) > 20 THEN 'cardinal' ELSE 'categorical' END AS role, count(DISTINCT league)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'division' AS "column", CASE WHEN count(DISTINCT division) > 20 THEN 'cardinal' ELSE 'categorical' END AS role, count(DISTINCT division)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'at_bat' AS "column", CASE WHEN count(DISTINCT at_bat) < 10 THEN 'numeric_categorical' ELSE 'numeric' END AS role, count(DISTINCT at_bat)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'hits' AS "column", CASE WHEN count(DISTINCT hits) < 10 THEN 'numeric_categorical' ELSE 'numeric' END AS role, count(DISTINCT hits)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'hm_run' AS "column", CASE WHEN count(DISTINCT hm_run) < 10 THEN 'numeric_categorical' ELSE 'numeric' END AS role, count(DISTINCT hm_run)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'runs' AS "column", CASE WHEN count(DISTINCT runs) < 10 THEN 'numeric_categorical' ELSE 'numeric' END AS role, count(DISTINCT runs)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'rbi' AS "column", CASE WHEN count(DISTINCT rbi) < 10 THEN 'numeric_categorical' ELSE 'numeric' END AS role, count(DISTINCT rbi)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'walks' AS "column", CASE WHEN count(DISTINCT walks) < 10 THEN 'numeric_categorical' ELSE 'numeric' END AS role, count(DISTINCT walks)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'years' AS "column", CASE WHEN count(DISTINCT years) < 10 THEN 'numeric_categorical' ELSE 'numeric' END AS role, count(DISTINCT years)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'c_at_bat' AS "column", CASE WHEN count(DISTINCT c_at_bat) < 10 THEN 'numeric_categorical' ELSE 'numeric' END AS role, count(DISTINCT c_at_bat)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'c_hits' AS "column", CASE WHEN count(DISTINCT c_hits) < 10 THEN 'numeric_categorical' ELSE 'numeric' END AS role, count(DISTINCT c_hits)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'c_hm_run' AS "column", CASE WHEN count(DISTINCT c_hm_run) < 10 THEN 'numeric_categorical' ELSE 'numeric' END AS role, count(DISTINCT c_hm_run)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'c_runs' AS "column", CASE WHEN count(DISTINCT c_runs) < 10 THEN 'numeric_categorical' ELSE 'numeric' END AS role, count(DISTINCT c_runs)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'c_rbi' AS "column", CASE WHEN count(DISTINCT c_rbi) < 10 THEN 'numeric_categorical' ELSE 'numeric' END AS role, count(DISTINCT c_rbi)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'c_walks' AS "column", CASE WHEN count(DISTINCT c_walks) < 10 THEN 'numeric_categorical' ELSE 'numeric' END AS role, count(DISTINCT c_walks)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'put_outs' AS "column", CASE WHEN count(DISTINCT put_outs) < 10 THEN 'numeric_categorical' ELSE 'numeric' END AS role, count(DISTINCT put_outs)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'assists' AS "column", CASE WHEN count(DISTINCT assists) < 10 THEN 'numeric_categorical' ELSE 'numeric' END AS role, count(DISTINCT assists)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'errors' AS "column", CASE WHEN count(DISTINCT errors) < 10 THEN 'numeric_categorical' ELSE 'numeric' END AS role, count(DISTINCT errors)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'salary' AS "column", CASE WHEN count(DISTINCT salary) < 10 THEN 'numeric_categorical' ELSE 'numeric' END AS role, count(DISTINCT salary)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'new_league' AS "column", CASE WHEN count(DISTINCT new_league) > 20 THEN 'cardinal' ELSE 'categorical' END AS role, count(DISTINCT new_league)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'all_star' AS "column", CASE WHEN count(DISTINCT all_star) < 10 THEN 'numeric_categorical' ELSE 'numeric' END AS role, count(DISTINCT all_star)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'source' AS "column", CASE WHEN count(DISTINCT source) > 20 THEN 'cardinal' ELSE 'categorical' END AS role, count(DISTINCT source)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'note' AS "column", CASE WHEN count(DISTINCT note) > 20 THEN 'cardinal' ELSE 'categorical' END AS role, count(DISTINCT note)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 'loaded_at' AS "column", 'other' AS role, count(DISTINCT loaded_at)::BIGINT AS "distinct" FROM ps
