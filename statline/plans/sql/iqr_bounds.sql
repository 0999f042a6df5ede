-- Quartile fences of each stat column, lower fence floored at zero.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons)
SELECT 'at_bat' AS "column", greatest(a - 1.5 * (b - a), 0) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(at_bat::DOUBLE, 0.25) AS a, quantile_cont(at_bat::DOUBLE, 0.75) AS b FROM ps)
UNION ALL
SELECT 'hits' AS "column", greatest(a - 1.5 * (b - a), 0) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(hits::DOUBLE, 0.25) AS a, quantile_cont(hits::DOUBLE, 0.75) AS b FROM ps)
UNION ALL
SELECT 'hm_run' AS "column", greatest(a - 1.5 * (b - a), 0) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(hm_run::DOUBLE, 0.25) AS a, quantile_cont(hm_run::DOUBLE, 0.75) AS b FROM ps)
UNION ALL
SELECT 'runs' AS "column", greatest(a - 1.5 * (b - a), 0) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(runs::DOUBLE, 0.25) AS a, quantile_cont(runs::DOUBLE, 0.75) AS b FROM ps)
UNION ALL
SELECT 'rbi' AS "column", greatest(a - 1.5 * (b - a), 0) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(rbi::DOUBLE, 0.25) AS a, quantile_cont(rbi::DOUBLE, 0.75) AS b FROM ps)
UNION ALL
SELECT 'walks' AS "column", greatest(a - 1.5 * (b - a), 0) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(walks::DOUBLE, 0.25) AS a, quantile_cont(walks::DOUBLE, 0.75) AS b FROM ps)
UNION ALL
SELECT 'years' AS "column", greatest(a - 1.5 * (b - a), 0) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(years::DOUBLE, 0.25) AS a, quantile_cont(years::DOUBLE, 0.75) AS b FROM ps)
UNION ALL
SELECT 'c_at_bat' AS "column", greatest(a - 1.5 * (b - a), 0) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(c_at_bat::DOUBLE, 0.25) AS a, quantile_cont(c_at_bat::DOUBLE, 0.75) AS b FROM ps)
UNION ALL
SELECT 'c_hits' AS "column", greatest(a - 1.5 * (b - a), 0) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(c_hits::DOUBLE, 0.25) AS a, quantile_cont(c_hits::DOUBLE, 0.75) AS b FROM ps)
UNION ALL
SELECT 'c_hm_run' AS "column", greatest(a - 1.5 * (b - a), 0) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(c_hm_run::DOUBLE, 0.25) AS a, quantile_cont(c_hm_run::DOUBLE, 0.75) AS b FROM ps)
UNION ALL
SELECT 'c_runs' AS "column", greatest(a - 1.5 * (b - a), 0) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(c_runs::DOUBLE, 0.25) AS a, quantile_cont(c_runs::DOUBLE, 0.75) AS b FROM ps)
UNION ALL
SELECT 'c_rbi' AS "column", greatest(a - 1.5 * (b - a), 0) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(c_rbi::DOUBLE, 0.25) AS a, quantile_cont(c_rbi::DOUBLE, 0.75) AS b FROM ps)
UNION ALL
SELECT 'c_walks' AS "column", greatest(a - 1.5 * (b - a), 0) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(c_walks::DOUBLE, 0.25) AS a, quantile_cont(c_walks::DOUBLE, 0.75) AS b FROM ps)
UNION ALL
SELECT 'put_outs' AS "column", greatest(a - 1.5 * (b - a), 0) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(put_outs::DOUBLE, 0.25) AS a, quantile_cont(put_outs::DOUBLE, 0.75) AS b FROM ps)
UNION ALL
SELECT 'assists' AS "column", greatest(a - 1.5 * (b - a), 0) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(assists::DOUBLE, 0.25) AS a, quantile_cont(assists::DOUBLE, 0.75) AS b FROM ps)
UNION ALL
SELECT 'errors' AS "column", greatest(a - 1.5 * (b - a), 0) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(errors::DOUBLE, 0.25) AS a, quantile_cont(errors::DOUBLE, 0.75) AS b FROM ps)
UNION ALL
SELECT 'salary' AS "column", greatest(a - 1.5 * (b - a), 0) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(salary::DOUBLE, 0.25) AS a, quantile_cont(salary::DOUBLE, 0.75) AS b FROM ps)
