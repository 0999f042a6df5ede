-- Stat values clipped to median-based fences fitted on all stored rows; one row per record.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons), recs AS (SELECT DISTINCT * FROM ps),
fz AS (SELECT 'at_bat' AS "column", a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(at_bat::DOUBLE, 0.5) AS a, quantile_cont(at_bat::DOUBLE, 0.95) AS b FROM ps)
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
capped AS (SELECT record_id, CASE WHEN at_bat < (SELECT low FROM fz WHERE "column" = 'at_bat') THEN (SELECT low FROM fz WHERE "column" = 'at_bat') WHEN at_bat > (SELECT up FROM fz WHERE "column" = 'at_bat') THEN (SELECT up FROM fz WHERE "column" = 'at_bat') ELSE at_bat::DOUBLE END AS at_bat, CASE WHEN hits < (SELECT low FROM fz WHERE "column" = 'hits') THEN (SELECT low FROM fz WHERE "column" = 'hits') WHEN hits > (SELECT up FROM fz WHERE "column" = 'hits') THEN (SELECT up FROM fz WHERE "column" = 'hits') ELSE hits::DOUBLE END AS hits, CASE WHEN hm_run < (SELECT low FROM fz WHERE "column" = 'hm_run') THEN (SELECT low FROM fz WHERE "column" = 'hm_run') WHEN hm_run > (SELECT up FROM fz WHERE "column" = 'hm_run') THEN (SELECT up FROM fz WHERE "column" = 'hm_run') ELSE hm_run::DOUBLE END AS hm_run, CASE WHEN runs < (SELECT low FROM fz WHERE "column" = 'runs') THEN (SELECT low FROM fz WHERE "column" = 'runs') WHEN runs > (SELECT up FROM fz WHERE "column" = 'runs') THEN (SELECT up FROM fz WHERE "column" = 'runs') ELSE runs::DOUBLE END AS runs, CASE WHEN rbi < (SELECT low FROM fz WHERE "column" = 'rbi') THEN (SELECT low FROM fz WHERE "column" = 'rbi') WHEN rbi > (SELECT up FROM fz WHERE "column" = 'rbi') THEN (SELECT up FROM fz WHERE "column" = 'rbi') ELSE rbi::DOUBLE END AS rbi, CASE WHEN walks < (SELECT low FROM fz WHERE "column" = 'walks') THEN (SELECT low FROM fz WHERE "column" = 'walks') WHEN walks > (SELECT up FROM fz WHERE "column" = 'walks') THEN (SELECT up FROM fz WHERE "column" = 'walks') ELSE walks::DOUBLE END AS walks, CASE WHEN years < (SELECT low FROM fz WHERE "column" = 'years') THEN (SELECT low FROM fz WHERE "column" = 'years') WHEN years > (SELECT up FROM fz WHERE "column" = 'years') THEN (SELECT up FROM fz WHERE "column" = 'years') ELSE years::DOUBLE END AS years, CASE WHEN c_at_bat < (SELECT low FROM fz WHERE "column" = 'c_at_bat') THEN (SELECT low FROM fz WHERE "column" = 'c_at_bat') WHEN c_at_bat > (SELECT up FROM fz WHERE "column" = 'c_at_bat') THEN (SELECT up FROM fz WHERE "column" = 'c_at_bat') ELSE c_at_bat::DOUBLE END AS c_at_bat, CASE WHEN c_hits < (SELECT low FROM fz WHERE "column" = 'c_hits') THEN (SELECT low FROM fz WHERE "column" = 'c_hits') WHEN c_hits > (SELECT up FROM fz WHERE "column" = 'c_hits') THEN (SELECT up FROM fz WHERE "column" = 'c_hits') ELSE c_hits::DOUBLE END AS c_hits, CASE WHEN c_hm_run < (SELECT low FROM fz WHERE "column" = 'c_hm_run') THEN (SELECT low FROM fz WHERE "column" = 'c_hm_run') WHEN c_hm_run > (SELECT up FROM fz WHERE "column" = 'c_hm_run') THEN (SELECT up FROM fz WHERE "column" = 'c_hm_run') ELSE c_hm_run::DOUBLE END AS c_hm_run, CASE WHEN c_runs < (SELECT low FROM fz WHERE "column" = 'c_runs') THEN (SELECT low FROM fz WHERE "column" = 'c_runs') WHEN c_runs > (SELECT up FROM fz WHERE "column" = 'c_runs') THEN (SELECT up FROM fz WHERE "column" = 'c_runs') ELSE c_runs::DOUBLE END AS c_runs, CASE WHEN c_rbi < (SELECT low FROM fz WHERE "column" = 'c_rbi') THEN (SELECT low FROM fz WHERE "column" = 'c_rbi') WHEN c_rbi > (SELECT up FROM fz WHERE "column" = 'c_rbi') THEN (SELECT up FROM fz WHERE "column" = 'c_rbi') ELSE c_rbi::DOUBLE END AS c_rbi, CASE WHEN c_walks < (SELECT low FROM fz WHERE "column" = 'c_walks') THEN (SELECT low FROM fz WHERE "column" = 'c_walks') WHEN c_walks > (SELECT up FROM fz WHERE "column" = 'c_walks') THEN (SELECT up FROM fz WHERE "column" = 'c_walks') ELSE c_walks::DOUBLE END AS c_walks, CASE WHEN put_outs < (SELECT low FROM fz WHERE "column" = 'put_outs') THEN (SELECT low FROM fz WHERE "column" = 'put_outs') WHEN put_outs > (SELECT up FROM fz WHERE "column" = 'put_outs') THEN (SELECT up FROM fz WHERE "column" = 'put_outs') ELSE put_outs::DOUBLE END AS put_outs, CASE WHEN assists < (SELECT low FROM fz WHERE "column" = 'assists') THEN (SELECT low FROM fz WHERE "column" = 'assists') WHEN assists > (SELECT up FROM fz WHERE "column" = 'assists') THEN (SELECT up FROM fz WHERE "column" = 'assists') ELSE assists::DOUBLE END AS assists, CASE WHEN errors < (SELECT low FROM fz WHERE "column" = 'errors') THEN (SELECT low FROM fz WHERE "column" = 'errors') WHEN errors > (SELECT up FROM fz WHERE "column" = 'errors') THEN (SELECT up FROM fz WHERE "column" = 'errors') ELSE errors::DOUBLE END AS errors, CASE WHEN salary < (SELECT low FROM fz WHERE "column" = 'salary') THEN (SELECT low FROM fz WHERE "column" = 'salary') WHEN salary > (SELECT up FROM fz WHERE "column" = 'salary') THEN (SELECT up FROM fz WHERE "column" = 'salary') ELSE salary::DOUBLE END AS salary FROM recs)
SELECT * FROM capped
