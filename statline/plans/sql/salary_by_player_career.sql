-- Per player: distinct stat records and seasons, first and last season, largest career hits and mean salary.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons),
recs AS (SELECT DISTINCT record_id, player_id, season, c_hits, salary FROM ps),
pp AS (SELECT player_id, count(*) AS n_records, count(DISTINCT season) AS n_seasons, min(season) AS first_season,
       max(season) AS last_season, max(c_hits) AS max_c_hits, avg(salary) AS mean_salary FROM recs GROUP BY player_id)
SELECT p.player_id, p.full_name, p.bats, p.country, coalesce(pp.n_records, 0)::BIGINT AS n_records,
  coalesce(pp.n_seasons, 0)::BIGINT AS n_seasons, pp.first_season, pp.last_season, pp.max_c_hits, pp.mean_salary
FROM players p LEFT JOIN pp ON pp.player_id = p.player_id
