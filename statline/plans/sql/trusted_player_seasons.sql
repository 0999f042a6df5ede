-- Standard codes of every record, with league and division from its club where missing, and its problems.
WITH r AS (SELECT DISTINCT * FROM player_seasons),
s AS (SELECT * REPLACE (
  nullif(translate(trim(team_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS team_code,
  nullif(translate(trim(league, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS league,
  nullif(translate(trim(division, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS division,
  nullif(translate(trim(new_league, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS new_league
) FROM r)
SELECT s.record_id, s.team_code, coalesce(s.league, t.league) AS league, coalesce(s.division, t.division) AS division,
  s.new_league,
  list_filter([
    CASE WHEN s.team_code IS NOT NULL AND t.team_code IS NULL THEN 'unknown_club' END,
    CASE WHEN least(at_bat, hits, hm_run, runs, rbi, walks, years, c_at_bat, c_hits, c_hm_run, c_runs, c_rbi, c_walks,
      put_outs, assists, errors) < 0 THEN 'negative_count' END,
    CASE WHEN greatest(at_bat - c_at_bat, hits - c_hits, hm_run - c_hm_run, runs - c_runs, rbi - c_rbi,
      walks - c_walks) > 0 THEN 'season_above_career' END
  ], lambda p: p IS NOT NULL) AS problems
FROM s LEFT JOIN teams t ON s.team_code = t.team_code
