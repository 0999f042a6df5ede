-- Count, mean, sample deviation, extremes and interpolated quartiles of the stat columns.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons)
SELECT 'at_bat' AS "column", count(at_bat)::BIGINT AS count, avg(at_bat::DOUBLE) AS mean, stddev_samp(at_bat::DOUBLE) AS std, min(at_bat)::DOUBLE AS min, quantile_cont(at_bat::DOUBLE, 0.25) AS q25, quantile_cont(at_bat::DOUBLE, 0.5) AS q50, quantile_cont(at_bat::DOUBLE, 0.75) AS q75, max(at_bat)::DOUBLE AS max FROM ps
UNION ALL
SELECT 'hits' AS "column", count(hits)::BIGINT AS count, avg(hits::DOUBLE) AS mean, stddev_samp(hits::DOUBLE) AS std, min(hits)::DOUBLE AS min, quantile_cont(hits::DOUBLE, 0.25) AS q25, quantile_cont(hits::DOUBLE, 0.5) AS q50, quantile_cont(hits::DOUBLE, 0.75) AS q75, max(hits)::DOUBLE AS max FROM ps
UNION ALL
SELECT 'hm_run' AS "column", count(hm_run)::BIGINT AS count, avg(hm_run::DOUBLE) AS mean, stddev_samp(hm_run::DOUBLE) AS std, min(hm_run)::DOUBLE AS min, quantile_cont(hm_run::DOUBLE, 0.25) AS q25, quantile_cont(hm_run::DOUBLE, 0.5) AS q50, quantile_cont(hm_run::DOUBLE, 0.75) AS q75, max(hm_run)::DOUBLE AS max FROM ps
UNION ALL
SELECT 'runs' AS "column", count(runs)::BIGINT AS count, avg(runs::DOUBLE) AS mean, stddev_samp(runs::DOUBLE) AS std, min(runs)::DOUBLE AS min, quantile_cont(runs::DOUBLE, 0.25) AS q25, quantile_cont(runs::DOUBLE, 0.5) AS q50, quantile_cont(runs::DOUBLE, 0.75) AS q75, max(runs)::DOUBLE AS max FROM ps
UNION ALL
SELECT 'rbi' AS "column", count(rbi)::BIGINT AS count, avg(rbi::DOUBLE) AS mean, stddev_samp(rbi::DOUBLE) AS std, min(rbi)::DOUBLE AS min, quantile_cont(rbi::DOUBLE, 0.25) AS q25, quantile_cont(rbi::DOUBLE, 0.5) AS q50, quantile_cont(rbi::DOUBLE, 0.75) AS q75, max(rbi)::DOUBLE AS max FROM ps
UNION ALL
SELECT 'walks' AS "column", count(walks)::BIGINT AS count, avg(walks::DOUBLE) AS mean, stddev_samp(walks::DOUBLE) AS std, min(walks)::DOUBLE AS min, quantile_cont(walks::DOUBLE, 0.25) AS q25, quantile_cont(walks::DOUBLE, 0.5) AS q50, quantile_cont(walks::DOUBLE, 0.75) AS q75, max(walks)::DOUBLE AS max FROM ps
UNION ALL
SELECT 'years' AS "column", count(years)::BIGINT AS count, avg(years::DOUBLE) AS mean, stddev_samp(years::DOUBLE) AS std, min(years)::DOUBLE AS min, quantile_cont(years::DOUBLE, 0.25) AS q25, quantile_cont(years::DOUBLE, 0.5) AS q50, quantile_cont(years::DOUBLE, 0.75) AS q75, max(years)::DOUBLE AS max FROM ps
UNION ALL
SELECT 'c_at_bat' AS "column", count(c_at_bat)::BIGINT AS count, avg(c_at_bat::DOUBLE) AS mean, stddev_samp(c_at_bat::DOUBLE) AS std, min(c_at_bat)::DOUBLE AS min, quantile_cont(c_at_bat::DOUBLE, 0.25) AS q25, quantile_cont(c_at_bat::DOUBLE, 0.5) AS q50, quantile_cont(c_at_bat::DOUBLE, 0.75) AS q75, max(c_at_bat)::DOUBLE AS max FROM ps
UNION ALL
SELECT 'c_hits' AS "column", count(c_hits)::BIGINT AS count, avg(c_hits::DOUBLE) AS mean, stddev_samp(c_hits::DOUBLE) AS std, min(c_hits)::DOUBLE AS min, quantile_cont(c_hits::DOUBLE, 0.25) AS q25, quantile_cont(c_hits::DOUBLE, 0.5) AS q50, quantile_cont(c_hits::DOUBLE, 0.75) AS q75, max(c_hits)::DOUBLE AS max FROM ps
UNION ALL
SELECT 'c_hm_run' AS "column", count(c_hm_run)::BIGINT AS count, avg(c_hm_run::DOUBLE) AS mean, stddev_samp(c_hm_run::DOUBLE) AS std, min(c_hm_run)::DOUBLE AS min, quantile_cont(c_hm_run::DOUBLE, 0.25) AS q25, quantile_cont(c_hm_run::DOUBLE, 0.5) AS q50, quantile_cont(c_hm_run::DOUBLE, 0.75) AS q75, max(c_hm_run)::DOUBLE AS max FROM ps
UNION ALL
SELECT 'c_runs' AS "column", count(c_runs)::BIGINT AS count, avg(c_runs::DOUBLE) AS mean, stddev_samp(c_runs::DOUBLE) AS std, min(c_runs)::DOUBLE AS min, quantile_cont(c_runs::DOUBLE, 0.25) AS q25, quantile_cont(c_runs::DOUBLE, 0.5) AS q50, quantile_cont(c_runs::DOUBLE, 0.75) AS q75, max(c_runs)::DOUBLE AS max FROM ps
UNION ALL
SELECT 'c_rbi' AS "column", count(c_rbi)::BIGINT AS count, avg(c_rbi::DOUBLE) AS mean, stddev_samp(c_rbi::DOUBLE) AS std, min(c_rbi)::DOUBLE AS min, quantile_cont(c_rbi::DOUBLE, 0.25) AS q25, quantile_cont(c_rbi::DOUBLE, 0.5) AS q50, quantile_cont(c_rbi::DOUBLE, 0.75) AS q75, max(c_rbi)::DOUBLE AS max FROM ps
UNION ALL
SELECT 'c_walks' AS "column", count(c_walks)::BIGINT AS count, avg(c_walks::DOUBLE) AS mean, stddev_samp(c_walks::DOUBLE) AS std, min(c_walks)::DOUBLE AS min, quantile_cont(c_walks::DOUBLE, 0.25) AS q25, quantile_cont(c_walks::DOUBLE, 0.5) AS q50, quantile_cont(c_walks::DOUBLE, 0.75) AS q75, max(c_walks)::DOUBLE AS max FROM ps
UNION ALL
SELECT 'put_outs' AS "column", count(put_outs)::BIGINT AS count, avg(put_outs::DOUBLE) AS mean, stddev_samp(put_outs::DOUBLE) AS std, min(put_outs)::DOUBLE AS min, quantile_cont(put_outs::DOUBLE, 0.25) AS q25, quantile_cont(put_outs::DOUBLE, 0.5) AS q50, quantile_cont(put_outs::DOUBLE, 0.75) AS q75, max(put_outs)::DOUBLE AS max FROM ps
UNION ALL
SELECT 'assists' AS "column", count(assists)::BIGINT AS count, avg(assists::DOUBLE) AS mean, stddev_samp(assists::DOUBLE) AS std, min(assists)::DOUBLE AS min, quantile_cont(assists::DOUBLE, 0.25) AS q25, quantile_cont(assists::DOUBLE, 0.5) AS q50, quantile_cont(assists::DOUBLE, 0.75) AS q75, max(assists)::DOUBLE AS max FROM ps
UNION ALL
SELECT 'errors' AS "column", count(errors)::BIGINT AS count, avg(errors::DOUBLE) AS mean, stddev_samp(errors::DOUBLE) AS std, min(errors)::DOUBLE AS min, quantile_cont(errors::DOUBLE, 0.25) AS q25, quantile_cont(errors::DOUBLE, 0.5) AS q50, quantile_cont(errors::DOUBLE, 0.75) AS q75, max(errors)::DOUBLE AS max FROM ps
UNION ALL
SELECT 'salary' AS "column", count(salary)::BIGINT AS count, avg(salary::DOUBLE) AS mean, stddev_samp(salary::DOUBLE) AS std, min(salary)::DOUBLE AS min, quantile_cont(salary::DOUBLE, 0.25) AS q25, quantile_cont(salary::DOUBLE, 0.5) AS q50, quantile_cont(salary::DOUBLE, 0.75) AS q75, max(salary)::DOUBLE AS max FROM ps
