-- Columns with missing values: count, percent of rows (half-even, 2 places) and rank.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons),
m AS (SELECT 0 AS pos, 'record_id' AS col, (count(*) - count(record_id)) AS n_miss FROM ps
UNION ALL SELECT 1 AS pos, 'player_id' AS col, (count(*) - count(player_id)) AS n_miss FROM ps
UNION ALL SELECT 2 AS pos, 'season' AS col, (count(*) - count(season)) AS n_miss FROM ps
UNION ALL SELECT 3 AS pos, 'team_code' AS col, (count(*) - count(team_code)) AS n_miss FROM ps
UNION ALL SELECT 4 AS pos, 'league' AS col, (count(*) - count(league)) AS n_miss FROM ps
UNION ALL SELECT 5 AS pos, 'division' AS col, (count(*) - count(division)) AS n_miss FROM ps
UNION ALL SELECT 6 AS pos, 'at_bat' AS col, (count(*) - count(at_bat)) AS n_miss FROM ps
UNION ALL SELECT 7 AS pos, 'hits' AS col, (count(*) - count(hits)) AS n_miss FROM ps
UNION ALL SELECT 8 AS pos, 'hm_run' AS col, (count(*) - count(hm_run)) AS n_miss FROM ps
UNION ALL SELECT 9 AS pos, 'runs' AS col, (count(*) - count(runs)) AS n_miss FROM ps
UNION ALL SELECT 10 AS pos, 'rbi' AS col, (count(*) - count(rbi)) AS n_miss FROM ps
UNION ALL SELECT 11 AS pos, 'walks' AS col, (count(*) - count(walks)) AS n_miss FROM ps
UNION ALL SELECT 12 AS pos, 'years' AS col, (count(*) - count(years)) AS n_miss FROM ps
UNION ALL SELECT 13 AS pos, 'c_at_bat' AS col, (count(*) - count(c_at_bat)) AS n_miss FROM ps
UNION ALL SELECT 14 AS pos, 'c_hits' AS col, (count(*) - count(c_hits)) AS n_miss FROM ps
UNION ALL SELECT 15 AS pos, 'c_hm_run' AS col, (count(*) - count(c_hm_run)) AS n_miss FROM ps
UNION ALL SELECT 16 AS pos, 'c_runs' AS col, (count(*) - count(c_runs)) AS n_miss FROM ps
UNION ALL SELECT 17 AS pos, 'c_rbi' AS col, (count(*) - count(c_rbi)) AS n_miss FROM ps
UNION ALL SELECT 18 AS pos, 'c_walks' AS col, (count(*) - count(c_walks)) AS n_miss FROM ps
UNION ALL SELECT 19 AS pos, 'put_outs' AS col, (count(*) - count(put_outs)) AS n_miss FROM ps
UNION ALL SELECT 20 AS pos, 'assists' AS col, (count(*) - count(assists)) AS n_miss FROM ps
UNION ALL SELECT 21 AS pos, 'errors' AS col, (count(*) - count(errors)) AS n_miss FROM ps
UNION ALL SELECT 22 AS pos, 'salary' AS col, (count(*) - count(salary)) AS n_miss FROM ps
UNION ALL SELECT 23 AS pos, 'new_league' AS col, (count(*) - count(new_league)) AS n_miss FROM ps
UNION ALL SELECT 24 AS pos, 'all_star' AS col, (count(*) - count(all_star)) AS n_miss FROM ps
UNION ALL SELECT 25 AS pos, 'source' AS col, (count(*) - count(source)) AS n_miss FROM ps
UNION ALL SELECT 26 AS pos, 'note' AS col, (count(*) - count(note)) AS n_miss FROM ps
UNION ALL SELECT 27 AS pos, 'loaded_at' AS col, (count(*) - count(loaded_at)) AS n_miss FROM ps)
SELECT col AS "column", n_miss::BIGINT AS n_miss, round_even(100.0 * n_miss / (SELECT count(*) FROM ps), 2) AS ratio,
  (row_number() OVER (ORDER BY n_miss DESC, pos))::INTEGER AS rank
FROM m WHERE n_miss > 0
