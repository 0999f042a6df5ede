-- Per batting side: players, their distinct stat records and the mean of present salaries.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons),
recs AS (SELECT DISTINCT record_id, player_id, salary FROM ps),
pp AS (SELECT player_id, count(*) AS n_records, count(salary) AS n_salary, sum(salary) AS sum_salary FROM recs GROUP BY player_id)
SELECT p.bats, count(*)::BIGINT AS n_players, coalesce(sum(pp.n_records), 0)::BIGINT AS n_records, sum(pp.sum_salary) / sum(pp.n_salary) AS mean_salary
FROM players p LEFT JOIN pp ON pp.player_id = p.player_id
GROUP BY p.bats
