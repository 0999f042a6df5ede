-- Per column of player_seasons: type, size, present, missing and exact distinct counts.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons)
SELECT 1::INTEGER AS position, 'record_id' AS "column", 'bigint' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(record_id)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(record_id))::BIGINT AS missing, count(DISTINCT record_id)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 2::INTEGER AS position, 'player_id' AS "column", 'bigint' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(player_id)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(player_id))::BIGINT AS missing, count(DISTINCT player_id)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 3::INTEGER AS position, 'season' AS "column", 'int' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(season)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(season))::BIGINT AS missing, count(DISTINCT season)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 4::INTEGER AS position, 'team_code' AS "column", 'string' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(team_code)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(team_code))::BIGINT AS missing, count(DISTINCT team_code)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 5::INTEGER AS position, 'league' AS "column", 'string' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(league)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(league))::BIGINT AS missing, count(DISTINCT league)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 6::INTEGER AS position, 'division' AS "column", 'string' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(division)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(division))::BIGINT AS missing, count(DISTINCT division)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 7::INTEGER AS position, 'at_bat' AS "column", 'bigint' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(at_bat)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(at_bat))::BIGINT AS missing, count(DISTINCT at_bat)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 8::INTEGER AS position, 'hits' AS "column", 'bigint' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(hits)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(hits))::BIGINT AS missing, count(DISTINCT hits)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 9::INTEGER AS position, 'hm_run' AS "column", 'bigint' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(hm_run)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(hm_run))::BIGINT AS missing, count(DISTINCT hm_run)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 10::INTEGER AS position, 'runs' AS "column", 'bigint' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(runs)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(runs))::BIGINT AS missing, count(DISTINCT runs)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 11::INTEGER AS position, 'rbi' AS "column", 'bigint' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(rbi)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(rbi))::BIGINT AS missing, count(DISTINCT rbi)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 12::INTEGER AS position, 'walks' AS "column", 'bigint' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(walks)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(walks))::BIGINT AS missing, count(DISTINCT walks)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 13::INTEGER AS position, 'years' AS "column", 'bigint' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(years)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(years))::BIGINT AS missing, count(DISTINCT years)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 14::INTEGER AS position, 'c_at_bat' AS "column", 'bigint' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(c_at_bat)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(c_at_bat))::BIGINT AS missing, count(DISTINCT c_at_bat)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 15::INTEGER AS position, 'c_hits' AS "column", 'bigint' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(c_hits)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(c_hits))::BIGINT AS missing, count(DISTINCT c_hits)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 16::INTEGER AS position, 'c_hm_run' AS "column", 'bigint' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(c_hm_run)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(c_hm_run))::BIGINT AS missing, count(DISTINCT c_hm_run)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 17::INTEGER AS position, 'c_runs' AS "column", 'bigint' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(c_runs)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(c_runs))::BIGINT AS missing, count(DISTINCT c_runs)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 18::INTEGER AS position, 'c_rbi' AS "column", 'bigint' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(c_rbi)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(c_rbi))::BIGINT AS missing, count(DISTINCT c_rbi)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 19::INTEGER AS position, 'c_walks' AS "column", 'bigint' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(c_walks)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(c_walks))::BIGINT AS missing, count(DISTINCT c_walks)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 20::INTEGER AS position, 'put_outs' AS "column", 'bigint' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(put_outs)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(put_outs))::BIGINT AS missing, count(DISTINCT put_outs)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 21::INTEGER AS position, 'assists' AS "column", 'bigint' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(assists)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(assists))::BIGINT AS missing, count(DISTINCT assists)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 22::INTEGER AS position, 'errors' AS "column", 'bigint' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(errors)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(errors))::BIGINT AS missing, count(DISTINCT errors)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 23::INTEGER AS position, 'salary' AS "column", 'double' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(salary)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(salary))::BIGINT AS missing, count(DISTINCT salary)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 24::INTEGER AS position, 'new_league' AS "column", 'string' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(new_league)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(new_league))::BIGINT AS missing, count(DISTINCT new_league)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 25::INTEGER AS position, 'all_star' AS "column", 'int' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(all_star)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(all_star))::BIGINT AS missing, count(DISTINCT all_star)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 26::INTEGER AS position, 'source' AS "column", 'string' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(source)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(source))::BIGINT AS missing, count(DISTINCT source)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 27::INTEGER AS position, 'note' AS "column", 'string' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(note)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(note))::BIGINT AS missing, count(DISTINCT note)::BIGINT AS "distinct" FROM ps
UNION ALL
SELECT 28::INTEGER AS position, 'loaded_at' AS "column", 'timestamp' AS type, (SELECT count(*) FROM ps)::BIGINT AS n_rows, 28::INTEGER AS n_columns, count(loaded_at)::BIGINT AS non_null, ((SELECT count(*) FROM ps) - count(loaded_at))::BIGINT AS missing, count(DISTINCT loaded_at)::BIGINT AS "distinct" FROM ps
