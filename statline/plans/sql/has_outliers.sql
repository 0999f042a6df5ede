-- Whether each stat column has a value outside its median-based fences.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons),
f AS (SELECT 'at_bat' AS "column", a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(at_bat::DOUBLE, 0.5) AS a, quantile_cont(at_bat::DOUBLE, 0.95) AS b FROM ps)
UNION ALL
SELECT 'hits' AS "column", a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(hits::DOUBLE, 0.5) AS a, quantile_cont(hits::DOUBLE, 0.95) AS b FROM ps)
UNION ALL
SELECT 'hm_run' AS "column", a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(hm_run::DOUBLE, 0.5) AS a, quantile_cont(hm_run::DOUBLE, 0.95) AS b FROM ps)
UNION ALL
SELECT 'runs' AS "column", a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(runs::DOUBLE, 0.5) AS a, quantile_cont(runs::DOUBLE, 0.95) AS b FROM ps)
UNION ALL
SELECT 'rbi' AS "column", a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(rbi::DOUBLE, 0.5) AS a, quantile_cont(rbi::DOUBLE, 0.95) AS b FROM ps)
UNION ALL
SELECT 'walks' AS "column", a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(walks::DOUBLE, 0.5) AS a, quantile_cont(walks::DOUBLE, 0.95) AS b FROM ps)
UNION ALL
SELECT 'years' AS "column", a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(years::DOUBLE, 0.5) AS a, quantile_cont(years::DOUBLE, 0.95) AS b FROM ps)
UNION ALL
SELECT 'c_at_bat' AS "column", a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(c_at_bat::DOUBLE, 0.5) AS a, quantile_cont(c_at_bat::DOUBLE, 0.95) AS b FROM ps)
UNION ALL
SELECT 'c_hits' AS "column", a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(c_hits::DOUBLE, 0.5) AS a, quantile_cont(c_hits::DOUBLE, 0.95) AS b FROM ps)
UNION ALL
SELECT 'c_hm_run' AS "column", a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(c_hm_run::DOUBLE, 0.5) AS a, quantile_cont(c_hm_run::DOUBLE, 0.95) AS b FROM ps)
UNION ALL
SELECT 'c_runs' AS "column", a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(c_runs::DOUBLE, 0.5) AS a, quantile_cont(c_runs::DOUBLE, 0.95) AS b FROM ps)
UNION ALL
SELECT 'c_rbi' AS "column", a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(c_rbi::DOUBLE, 0.5) AS a, quantile_cont(c_rbi::DOUBLE, 0.95) AS b FROM ps)
UNION ALL
SELECT 'c_walks' AS "column", a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(c_walks::DOUBLE, 0.5) AS a, quantile_cont(c_walks::DOUBLE, 0.95) AS b FROM ps)
UNION ALL
SELECT 'put_outs' AS "column", a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(put_outs::DOUBLE, 0.5) AS a, quantile_cont(put_outs::DOUBLE, 0.95) AS b FROM ps)
UNION ALL
SELECT 'assists' AS "column", a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(assists::DOUBLE, 0.5) AS a, quantile_cont(assists::DOUBLE, 0.95) AS b FROM ps)
UNION ALL
SELECT 'errors' AS "column", a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(errors::DOUBLE, 0.5) AS a, quantile_cont(errors::DOUBLE, 0.95) AS b FROM ps)
UNION ALL
SELECT 'salary' AS "column", a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(salary::DOUBLE, 0.5) AS a, quantile_cont(salary::DOUBLE, 0.95) AS b FROM ps)),
long AS (SELECT 'at_bat' AS col, at_bat::DOUBLE AS x FROM ps
UNION ALL SELECT 'hits' AS col, hits::DOUBLE AS x FROM ps
UNION ALL SELECT 'hm_run' AS col, hm_run::DOUBLE AS x FROM ps
UNION ALL SELECT 'runs' AS col, runs::DOUBLE AS x FROM ps
UNION ALL SELECT 'rbi' AS col, rbi::DOUBLE AS x FROM ps
UNION ALL SELECT 'walks' AS col, walks::DOUBLE AS x FROM ps
UNION ALL SELECT 'years' AS col, years::DOUBLE AS x FROM ps
UNION ALL SELECT 'c_at_bat' AS col, c_at_bat::DOUBLE AS x FROM ps
UNION ALL SELECT 'c_hits' AS col, c_hits::DOUBLE AS x FROM ps
UNION ALL SELECT 'c_hm_run' AS col, c_hm_run::DOUBLE AS x FROM ps
UNION ALL SELECT 'c_runs' AS col, c_runs::DOUBLE AS x FROM ps
UNION ALL SELECT 'c_rbi' AS col, c_rbi::DOUBLE AS x FROM ps
UNION ALL SELECT 'c_walks' AS col, c_walks::DOUBLE AS x FROM ps
UNION ALL SELECT 'put_outs' AS col, put_outs::DOUBLE AS x FROM ps
UNION ALL SELECT 'assists' AS col, assists::DOUBLE AS x FROM ps
UNION ALL SELECT 'errors' AS col, errors::DOUBLE AS x FROM ps
UNION ALL SELECT 'salary' AS col, salary::DOUBLE AS x FROM ps),
cnt AS (SELECT f."column", f.low, f.up, count(*) FILTER (WHERE long.x < f.low) AS n_low, count(*) FILTER (WHERE long.x > f.up) AS n_high
        FROM f JOIN long ON long.col = f."column" GROUP BY f."column", f.low, f.up)
SELECT "column", (n_low + n_high) > 0 AS has_outliers FROM cnt
