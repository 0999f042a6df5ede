-- Per club: matched records, distinct players and mean salary, clubs without rows included.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons), recs AS (SELECT DISTINCT * FROM ps),
a AS (SELECT team_code, count(*) AS n_records, count(DISTINCT player_id) AS n_players, avg(salary) AS mean_salary FROM recs GROUP BY team_code)
SELECT t.team_code, t.league, t.division, coalesce(a.n_records, 0)::BIGINT AS n_records, coalesce(a.n_players, 0)::BIGINT AS n_players, a.mean_salary
FROM teams t LEFT JOIN a ON a.team_code = t.team_code
