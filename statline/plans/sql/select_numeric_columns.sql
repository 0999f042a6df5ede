-- Every stored row projected to the integer and floating columns (NaN kept).
SELECT record_id, player_id, season, at_bat, hits, hm_run, runs, rbi, walks, years, c_at_bat, c_hits, c_hm_run, c_runs, c_rbi, c_walks, put_outs, assists, errors, salary, all_star FROM player_seasons
