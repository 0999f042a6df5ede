-- Mean of each stat column for all-star and other seasons.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons)
SELECT 'at_bat' AS "column", all_star::INTEGER AS all_star, avg(at_bat::DOUBLE) AS mean FROM ps GROUP BY all_star
UNION ALL
SELECT 'hits' AS "column", all_star::INTEGER AS all_star, avg(hits::DOUBLE) AS mean FROM ps GROUP BY all_star
UNION ALL
SELECT 'hm_run' AS "column", all_star::INTEGER AS all_star, avg(hm_run::DOUBLE) AS mean FROM ps GROUP BY all_star
UNION ALL
SELECT 'runs' AS "column", all_star::INTEGER AS all_star, avg(runs::DOUBLE) AS mean FROM ps GROUP BY all_star
UNION ALL
SELECT 'rbi' AS "column", all_star::INTEGER AS all_star, avg(rbi::DOUBLE) AS mean FROM ps GROUP BY all_star
UNION ALL
SELECT 'walks' AS "column", all_star::INTEGER AS all_star, avg(walks::DOUBLE) AS mean FROM ps GROUP BY all_star
UNION ALL
SELECT 'years' AS "column", all_star::INTEGER AS all_star, avg(years::DOUBLE) AS mean FROM ps GROUP BY all_star
UNION ALL
SELECT 'c_at_bat' AS "column", all_star::INTEGER AS all_star, avg(c_at_bat::DOUBLE) AS mean FROM ps GROUP BY all_star
UNION ALL
SELECT 'c_hits' AS "column", all_star::INTEGER AS all_star, avg(c_hits::DOUBLE) AS mean FROM ps GROUP BY all_star
UNION ALL
SELECT 'c_hm_run' AS "column", all_star::INTEGER AS all_star, avg(c_hm_run::DOUBLE) AS mean FROM ps GROUP BY all_star
UNION ALL
SELECT 'c_runs' AS "column", all_star::INTEGER AS all_star, avg(c_runs::DOUBLE) AS mean FROM ps GROUP BY all_star
UNION ALL
SELECT 'c_rbi' AS "column", all_star::INTEGER AS all_star, avg(c_rbi::DOUBLE) AS mean FROM ps GROUP BY all_star
UNION ALL
SELECT 'c_walks' AS "column", all_star::INTEGER AS all_star, avg(c_walks::DOUBLE) AS mean FROM ps GROUP BY all_star
UNION ALL
SELECT 'put_outs' AS "column", all_star::INTEGER AS all_star, avg(put_outs::DOUBLE) AS mean FROM ps GROUP BY all_star
UNION ALL
SELECT 'assists' AS "column", all_star::INTEGER AS all_star, avg(assists::DOUBLE) AS mean FROM ps GROUP BY all_star
UNION ALL
SELECT 'errors' AS "column", all_star::INTEGER AS all_star, avg(errors::DOUBLE) AS mean FROM ps GROUP BY all_star
UNION ALL
SELECT 'salary' AS "column", all_star::INTEGER AS all_star, avg(salary::DOUBLE) AS mean FROM ps GROUP BY all_star
