-- Exact interpolated quantiles of the stat columns at eight probabilities.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons)
SELECT 'at_bat' AS "column", 0.0::DOUBLE AS prob, quantile_cont(at_bat::DOUBLE, 0.0) AS value FROM ps
UNION ALL
SELECT 'at_bat' AS "column", 0.05::DOUBLE AS prob, quantile_cont(at_bat::DOUBLE, 0.05) AS value FROM ps
UNION ALL
SELECT 'at_bat' AS "column", 0.25::DOUBLE AS prob, quantile_cont(at_bat::DOUBLE, 0.25) AS value FROM ps
UNION ALL
SELECT 'at_bat' AS "column", 0.5::DOUBLE AS prob, quantile_cont(at_bat::DOUBLE, 0.5) AS value FROM ps
UNION ALL
SELECT 'at_bat' AS "column", 0.75::DOUBLE AS prob, quantile_cont(at_bat::DOUBLE, 0.75) AS value FROM ps
UNION ALL
SELECT 'at_bat' AS "column", 0.95::DOUBLE AS prob, quantile_cont(at_bat::DOUBLE, 0.95) AS value FROM ps
UNION ALL
SELECT 'at_bat' AS "column", 0.99::DOUBLE AS prob, quantile_cont(at_bat::DOUBLE, 0.99) AS value FROM ps
UNION ALL
SELECT 'at_bat' AS "column", 1.0::DOUBLE AS prob, quantile_cont(at_bat::DOUBLE, 1.0) AS value FROM ps
UNION ALL
SELECT 'hits' AS "column", 0.0::DOUBLE AS prob, quantile_cont(hits::DOUBLE, 0.0) AS value FROM ps
UNION ALL
SELECT 'hits' AS "column", 0.05::DOUBLE AS prob, quantile_cont(hits::DOUBLE, 0.05) AS value FROM ps
UNION ALL
SELECT 'hits' AS "column", 0.25::DOUBLE AS prob, quantile_cont(hits::DOUBLE, 0.25) AS value FROM ps
UNION ALL
SELECT 'hits' AS "column", 0.5::DOUBLE AS prob, quantile_cont(hits::DOUBLE, 0.5) AS value FROM ps
UNION ALL
SELECT 'hits' AS "column", 0.75::DOUBLE AS prob, quantile_cont(hits::DOUBLE, 0.75) AS value FROM ps
UNION ALL
SELECT 'hits' AS "column", 0.95::DOUBLE AS prob, quantile_cont(hits::DOUBLE, 0.95) AS value FROM ps
UNION ALL
SELECT 'hits' AS "column", 0.99::DOUBLE AS prob, quantile_cont(hits::DOUBLE, 0.99) AS value FROM ps
UNION ALL
SELECT 'hits' AS "column", 1.0::DOUBLE AS prob, quantile_cont(hits::DOUBLE, 1.0) AS value FROM ps
UNION ALL
SELECT 'hm_run' AS "column", 0.0::DOUBLE AS prob, quantile_cont(hm_run::DOUBLE, 0.0) AS value FROM ps
UNION ALL
SELECT 'hm_run' AS "column", 0.05::DOUBLE AS prob, quantile_cont(hm_run::DOUBLE, 0.05) AS value FROM ps
UNION ALL
SELECT 'hm_run' AS "column", 0.25::DOUBLE AS prob, quantile_cont(hm_run::DOUBLE, 0.25) AS value FROM ps
UNION ALL
SELECT 'hm_run' AS "column", 0.5::DOUBLE AS prob, quantile_cont(hm_run::DOUBLE, 0.5) AS value FROM ps
UNION ALL
SELECT 'hm_run' AS "column", 0.75::DOUBLE AS prob, quantile_cont(hm_run::DOUBLE, 0.75) AS value FROM ps
UNION ALL
SELECT 'hm_run' AS "column", 0.95::DOUBLE AS prob, quantile_cont(hm_run::DOUBLE, 0.95) AS value FROM ps
UNION ALL
SELECT 'hm_run' AS "column", 0.99::DOUBLE AS prob, quantile_cont(hm_run::DOUBLE, 0.99) AS value FROM ps
UNION ALL
SELECT 'hm_run' AS "column", 1.0::DOUBLE AS prob, quantile_cont(hm_run::DOUBLE, 1.0) AS value FROM ps
UNION ALL
SELECT 'runs' AS "column", 0.0::DOUBLE AS prob, quantile_cont(runs::DOUBLE, 0.0) AS value FROM ps
UNION ALL
SELECT 'runs' AS "column", 0.05::DOUBLE AS prob, quantile_cont(runs::DOUBLE, 0.05) AS value FROM ps
UNION ALL
SELECT 'runs' AS "column", 0.25::DOUBLE AS prob, quantile_cont(runs::DOUBLE, 0.25) AS value FROM ps
UNION ALL
SELECT 'runs' AS "column", 0.5::DOUBLE AS prob, quantile_cont(runs::DOUBLE, 0.5) AS value FROM ps
UNION ALL
SELECT 'runs' AS "column", 0.75::DOUBLE AS prob, quantile_cont(runs::DOUBLE, 0.75) AS value FROM ps
UNION ALL
SELECT 'runs' AS "column", 0.95::DOUBLE AS prob, quantile_cont(runs::DOUBLE, 0.95) AS value FROM ps
UNION ALL
SELECT 'runs' AS "column", 0.99::DOUBLE AS prob, quantile_cont(runs::DOUBLE, 0.99) AS value FROM ps
UNION ALL
SELECT 'runs' AS "column", 1.0::DOUBLE AS prob, quantile_cont(runs::DOUBLE, 1.0) AS value FROM ps
UNION ALL
SELECT 'rbi' AS "column", 0.0::DOUBLE AS prob, quantile_cont(rbi::DOUBLE, 0.0) AS value FROM ps
UNION ALL
SELECT 'rbi' AS "column", 0.05::DOUBLE AS prob, quantile_cont(rbi::DOUBLE, 0.05) AS value FROM ps
UNION ALL
SELECT 'rbi' AS "column", 0.25::DOUBLE AS prob, quantile_cont(rbi::DOUBLE, 0.25) AS value FROM ps
UNION ALL
SELECT 'rbi' AS "column", 0.5::DOUBLE AS prob, quantile_cont(rbi::DOUBLE, 0.5) AS value FROM ps
UNION ALL
SELECT 'rbi' AS "column", 0.75::DOUBLE AS prob, quantile_cont(rbi::DOUBLE, 0.75) AS value FROM ps
UNION ALL
SELECT 'rbi' AS "column", 0.95::DOUBLE AS prob, quantile_cont(rbi::DOUBLE, 0.95) AS value FROM ps
UNION ALL
SELECT 'rbi' AS "column", 0.99::DOUBLE AS prob, quantile_cont(rbi::DOUBLE, 0.99) AS value FROM ps
UNION ALL
SELECT 'rbi' AS "column", 1.0::DOUBLE AS prob, quantile_cont(rbi::DOUBLE, 1.0) AS value FROM ps
UNION ALL
SELECT 'walks' AS "column", 0.0::DOUBLE AS prob, quantile_cont(walks::DOUBLE, 0.0) AS value FROM ps
UNION ALL
SELECT 'walks' AS "column", 0.05::DOUBLE AS prob, quantile_cont(walks::DOUBLE, 0.05) AS value FROM ps
UNION ALL
SELECT 'walks' AS "column", 0.25::DOUBLE AS prob, quantile_cont(walks::DOUBLE, 0.25) AS value FROM ps
UNION ALL
SELECT 'walks' AS "column", 0.5::DOUBLE AS prob, quantile_cont(walks::DOUBLE, 0.5) AS value FROM ps
UNION ALL
SELECT 'walks' AS "column", 0.75::DOUBLE AS prob, quantile_cont(walks::DOUBLE, 0.75) AS value FROM ps
UNION ALL
SELECT 'walks' AS "column", 0.95::DOUBLE AS prob, quantile_cont(walks::DOUBLE, 0.95) AS value FROM ps
UNION ALL
SELECT 'walks' AS "column", 0.99::DOUBLE AS prob, quantile_cont(walks::DOUBLE, 0.99) AS value FROM ps
UNION ALL
SELECT 'walks' AS "column", 1.0::DOUBLE AS prob, quantile_cont(walks::DOUBLE, 1.0) AS value FROM ps
UNION ALL
SELECT 'years' AS "column", 0.0::DOUBLE AS prob, quantile_cont(years::DOUBLE, 0.0) AS value FROM ps
UNION ALL
SELECT 'years' AS "column", 0.05::DOUBLE AS prob, quantile_cont(years::DOUBLE, 0.05) AS value FROM ps
UNION ALL
SELECT 'years' AS "column", 0.25::DOUBLE AS prob, quantile_cont(years::DOUBLE, 0.25) AS value FROM ps
UNION ALL
SELECT 'years' AS "column", 0.5::DOUBLE AS prob, quantile_cont(years::DOUBLE, 0.5) AS value FROM ps
UNION ALL
SELECT 'years' AS "column", 0.75::DOUBLE AS prob, quantile_cont(years::DOUBLE, 0.75) AS value FROM ps
UNION ALL
SELECT 'years' AS "column", 0.95::DOUBLE AS prob, quantile_cont(years::DOUBLE, 0.95) AS value FROM ps
UNION ALL
SELECT 'years' AS "column", 0.99::DOUBLE AS prob, quantile_cont(years::DOUBLE, 0.99) AS value FROM ps
UNION ALL
SELECT 'years' AS "column", 1.0::DOUBLE AS prob, quantile_cont(years::DOUBLE, 1.0) AS value FROM ps
UNION ALL
SELECT 'c_at_bat' AS "column", 0.0::DOUBLE AS prob, quantile_cont(c_at_bat::DOUBLE, 0.0) AS value FROM ps
UNION ALL
SELECT 'c_at_bat' AS "column", 0.05::DOUBLE AS prob, quantile_cont(c_at_bat::DOUBLE, 0.05) AS value FROM ps
UNION ALL
SELECT 'c_at_bat' AS "column", 0.25::DOUBLE AS prob, quantile_cont(c_at_bat::DOUBLE, 0.25) AS value FROM ps
UNION ALL
SELECT 'c_at_bat' AS "column", 0.5::DOUBLE AS prob, quantile_cont(c_at_bat::DOUBLE, 0.5) AS value FROM ps
UNION ALL
SELECT 'c_at_bat' AS "column", 0.75::DOUBLE AS prob, quantile_cont(c_at_bat::DOUBLE, 0.75) AS value FROM ps
UNION ALL
SELECT 'c_at_bat' AS "column", 0.95::DOUBLE AS prob, quantile_cont(c_at_bat::DOUBLE, 0.95) AS value FROM ps
UNION ALL
SELECT 'c_at_bat' AS "column", 0.99::DOUBLE AS prob, quantile_cont(c_at_bat::DOUBLE, 0.99) AS value FROM ps
UNION ALL
SELECT 'c_at_bat' AS "column", 1.0::DOUBLE AS prob, quantile_cont(c_at_bat::DOUBLE, 1.0) AS value FROM ps
UNION ALL
SELECT 'c_hits' AS "column", 0.0::DOUBLE AS prob, quantile_cont(c_hits::DOUBLE, 0.0) AS value FROM ps
UNION ALL
SELECT 'c_hits' AS "column", 0.05::DOUBLE AS prob, quantile_cont(c_hits::DOUBLE, 0.05) AS value FROM ps
UNION ALL
SELECT 'c_hits' AS "column", 0.25::DOUBLE AS prob, quantile_cont(c_hits::DOUBLE, 0.25) AS value FROM ps
UNION ALL
SELECT 'c_hits' AS "column", 0.5::DOUBLE AS prob, quantile_cont(c_hits::DOUBLE, 0.5) AS value FROM ps
UNION ALL
SELECT 'c_hits' AS "column", 0.75::DOUBLE AS prob, quantile_cont(c_hits::DOUBLE, 0.75) AS value FROM ps
UNION ALL
SELECT 'c_hits' AS "column", 0.95::DOUBLE AS prob, quantile_cont(c_hits::DOUBLE, 0.95) AS value FROM ps
UNION ALL
SELECT 'c_hits' AS "column", 0.99::DOUBLE AS prob, quantile_cont(c_hits::DOUBLE, 0.99) AS value FROM ps
UNION ALL
SELECT 'c_hits' AS "column", 1.0::DOUBLE AS prob, quantile_cont(c_hits::DOUBLE, 1.0) AS value FROM ps
UNION ALL
SELECT 'c_hm_run' AS "column", 0.0::DOUBLE AS prob, quantile_cont(c_hm_run::DOUBLE, 0.0) AS value FROM ps
UNION ALL
SELECT 'c_hm_run' AS "column", 0.05::DOUBLE AS prob, quantile_cont(c_hm_run::DOUBLE, 0.05) AS value FROM ps
UNION ALL
SELECT 'c_hm_run' AS "column", 0.25::DOUBLE AS prob, quantile_cont(c_hm_run::DOUBLE, 0.25) AS value FROM ps
UNION ALL
SELECT 'c_hm_run' AS "column", 0.5::DOUBLE AS prob, quantile_cont(c_hm_run::DOUBLE, 0.5) AS value FROM ps
UNION ALL
SELECT 'c_hm_run' AS "column", 0.75::DOUBLE AS prob, quantile_cont(c_hm_run::DOUBLE, 0.75) AS value FROM ps
UNION ALL
SELECT 'c_hm_run' AS "column", 0.95::DOUBLE AS prob, quantile_cont(c_hm_run::DOUBLE, 0.95) AS value FROM ps
UNION ALL
SELECT 'c_hm_run' AS "column", 0.99::DOUBLE AS prob, quantile_cont(c_hm_run::DOUBLE, 0.99) AS value FROM ps
UNION ALL
SELECT 'c_hm_run' AS "column", 1.0::DOUBLE AS prob, quantile_cont(c_hm_run::DOUBLE, 1.0) AS value FROM ps
UNION ALL
SELECT 'c_runs' AS "column", 0.0::DOUBLE AS prob, quantile_cont(c_runs::DOUBLE, 0.0) AS value FROM ps
UNION ALL
SELECT 'c_runs' AS "column", 0.05::DOUBLE AS prob, quantile_cont(c_runs::DOUBLE, 0.05) AS value FROM ps
UNION ALL
SELECT 'c_runs' AS "column", 0.25::DOUBLE AS prob, quantile_cont(c_runs::DOUBLE, 0.25) AS value FROM ps
UNION ALL
SELECT 'c_runs' AS "column", 0.5::DOUBLE AS prob, quantile_cont(c_runs::DOUBLE, 0.5) AS value FROM ps
UNION ALL
SELECT 'c_runs' AS "column", 0.75::DOUBLE AS prob, quantile_cont(c_runs::DOUBLE, 0.75) AS value FROM ps
UNION ALL
SELECT 'c_runs' AS "column", 0.95::DOUBLE AS prob, quantile_cont(c_runs::DOUBLE, 0.95) AS value FROM ps
UNION ALL
SELECT 'c_runs' AS "column", 0.99::DOUBLE AS prob, quantile_cont(c_runs::DOUBLE, 0.99) AS value FROM ps
UNION ALL
SELECT 'c_runs' AS "column", 1.0::DOUBLE AS prob, quantile_cont(c_runs::DOUBLE, 1.0) AS value FROM ps
UNION ALL
SELECT 'c_rbi' AS "column", 0.0::DOUBLE AS prob, quantile_cont(c_rbi::DOUBLE, 0.0) AS value FROM ps
UNION ALL
SELECT 'c_rbi' AS "column", 0.05::DOUBLE AS prob, quantile_cont(c_rbi::DOUBLE, 0.05) AS value FROM ps
UNION ALL
SELECT 'c_rbi' AS "column", 0.25::DOUBLE AS prob, quantile_cont(c_rbi::DOUBLE, 0.25) AS value FROM ps
UNION ALL
SELECT 'c_rbi' AS "column", 0.5::DOUBLE AS prob, quantile_cont(c_rbi::DOUBLE, 0.5) AS value FROM ps
UNION ALL
SELECT 'c_rbi' AS "column", 0.75::DOUBLE AS prob, quantile_cont(c_rbi::DOUBLE, 0.75) AS value FROM ps
UNION ALL
SELECT 'c_rbi' AS "column", 0.95::DOUBLE AS prob, quantile_cont(c_rbi::DOUBLE, 0.95) AS value FROM ps
UNION ALL
SELECT 'c_rbi' AS "column", 0.99::DOUBLE AS prob, quantile_cont(c_rbi::DOUBLE, 0.99) AS value FROM ps
UNION ALL
SELECT 'c_rbi' AS "column", 1.0::DOUBLE AS prob, quantile_cont(c_rbi::DOUBLE, 1.0) AS value FROM ps
UNION ALL
SELECT 'c_walks' AS "column", 0.0::DOUBLE AS prob, quantile_cont(c_walks::DOUBLE, 0.0) AS value FROM ps
UNION ALL
SELECT 'c_walks' AS "column", 0.05::DOUBLE AS prob, quantile_cont(c_walks::DOUBLE, 0.05) AS value FROM ps
UNION ALL
SELECT 'c_walks' AS "column", 0.25::DOUBLE AS prob, quantile_cont(c_walks::DOUBLE, 0.25) AS value FROM ps
UNION ALL
SELECT 'c_walks' AS "column", 0.5::DOUBLE AS prob, quantile_cont(c_walks::DOUBLE, 0.5) AS value FROM ps
UNION ALL
SELECT 'c_walks' AS "column", 0.75::DOUBLE AS prob, quantile_cont(c_walks::DOUBLE, 0.75) AS value FROM ps
UNION ALL
SELECT 'c_walks' AS "column", 0.95::DOUBLE AS prob, quantile_cont(c_walks::DOUBLE, 0.95) AS value FROM ps
UNION ALL
SELECT 'c_walks' AS "column", 0.99::DOUBLE AS prob, quantile_cont(c_walks::DOUBLE, 0.99) AS value FROM ps
UNION ALL
SELECT 'c_walks' AS "column", 1.0::DOUBLE AS prob, quantile_cont(c_walks::DOUBLE, 1.0) AS value FROM ps
UNION ALL
SELECT 'put_outs' AS "column", 0.0::DOUBLE AS prob, quantile_cont(put_outs::DOUBLE, 0.0) AS value FROM ps
UNION ALL
SELECT 'put_outs' AS "column", 0.05::DOUBLE AS prob, quantile_cont(put_outs::DOUBLE, 0.05) AS value FROM ps
UNION ALL
SELECT 'put_outs' AS "column", 0.25::DOUBLE AS prob, quantile_cont(put_outs::DOUBLE, 0.25) AS value FROM ps
UNION ALL
SELECT 'put_outs' AS "column", 0.5::DOUBLE AS prob, quantile_cont(put_outs::DOUBLE, 0.5) AS value FROM ps
UNION ALL
SELECT 'put_outs' AS "column", 0.75::DOUBLE AS prob, quantile_cont(put_outs::DOUBLE, 0.75) AS value FROM ps
UNION ALL
SELECT 'put_outs' AS "column", 0.95::DOUBLE AS prob, quantile_cont(put_outs::DOUBLE, 0.95) AS value FROM ps
UNION ALL
SELECT 'put_outs' AS "column", 0.99::DOUBLE AS prob, quantile_cont(put_outs::DOUBLE, 0.99) AS value FROM ps
UNION ALL
SELECT 'put_outs' AS "column", 1.0::DOUBLE AS prob, quantile_cont(put_outs::DOUBLE, 1.0) AS value FROM ps
UNION ALL
SELECT 'assists' AS "column", 0.0::DOUBLE AS prob, quantile_cont(assists::DOUBLE, 0.0) AS value FROM ps
UNION ALL
SELECT 'assists' AS "column", 0.05::DOUBLE AS prob, quantile_cont(assists::DOUBLE, 0.05) AS value FROM ps
UNION ALL
SELECT 'assists' AS "column", 0.25::DOUBLE AS prob, quantile_cont(assists::DOUBLE, 0.25) AS value FROM ps
UNION ALL
SELECT 'assists' AS "column", 0.5::DOUBLE AS prob, quantile_cont(assists::DOUBLE, 0.5) AS value FROM ps
UNION ALL
SELECT 'assists' AS "column", 0.75::DOUBLE AS prob, quantile_cont(assists::DOUBLE, 0.75) AS value FROM ps
UNION ALL
SELECT 'assists' AS "column", 0.95::DOUBLE AS prob, quantile_cont(assists::DOUBLE, 0.95) AS value FROM ps
UNION ALL
SELECT 'assists' AS "column", 0.99::DOUBLE AS prob, quantile_cont(assists::DOUBLE, 0.99) AS value FROM ps
UNION ALL
SELECT 'assists' AS "column", 1.0::DOUBLE AS prob, quantile_cont(assists::DOUBLE, 1.0) AS value FROM ps
UNION ALL
SELECT 'errors' AS "column", 0.0::DOUBLE AS prob, quantile_cont(errors::DOUBLE, 0.0) AS value FROM ps
UNION ALL
SELECT 'errors' AS "column", 0.05::DOUBLE AS prob, quantile_cont(errors::DOUBLE, 0.05) AS value FROM ps
UNION ALL
SELECT 'errors' AS "column", 0.25::DOUBLE AS prob, quantile_cont(errors::DOUBLE, 0.25) AS value FROM ps
UNION ALL
SELECT 'errors' AS "column", 0.5::DOUBLE AS prob, quantile_cont(errors::DOUBLE, 0.5) AS value FROM ps
UNION ALL
SELECT 'errors' AS "column", 0.75::DOUBLE AS prob, quantile_cont(errors::DOUBLE, 0.75) AS value FROM ps
UNION ALL
SELECT 'errors' AS "column", 0.95::DOUBLE AS prob, quantile_cont(errors::DOUBLE, 0.95) AS value FROM ps
UNION ALL
SELECT 'errors' AS "column", 0.99::DOUBLE AS prob, quantile_cont(errors::DOUBLE, 0.99) AS value FROM ps
UNION ALL
SELECT 'errors' AS "column", 1.0::DOUBLE AS prob, quantile_cont(errors::DOUBLE, 1.0) AS value FROM ps
UNION ALL
SELECT 'salary' AS "column", 0.0::DOUBLE AS prob, quantile_cont(salary::DOUBLE, 0.0) AS value FROM ps
UNION ALL
SELECT 'salary' AS "column", 0.05::DOUBLE AS prob, quantile_cont(salary::DOUBLE, 0.05) AS value FROM ps
UNION ALL
SELECT 'salary' AS "column", 0.25::DOUBLE AS prob, quantile_cont(salary::DOUBLE, 0.25) AS value FROM ps
UNION ALL
SELECT 'salary' AS "column", 0.5::DOUBLE AS prob, quantile_cont(salary::DOUBLE, 0.5) AS value FROM ps
UNION ALL
SELECT 'salary' AS "column", 0.75::DOUBLE AS prob, quantile_cont(salary::DOUBLE, 0.75) AS value FROM ps
UNION ALL
SELECT 'salary' AS "column", 0.95::DOUBLE AS prob, quantile_cont(salary::DOUBLE, 0.95) AS value FROM ps
UNION ALL
SELECT 'salary' AS "column", 0.99::DOUBLE AS prob, quantile_cont(salary::DOUBLE, 0.99) AS value FROM ps
UNION ALL
SELECT 'salary' AS "column", 1.0::DOUBLE AS prob, quantile_cont(salary::DOUBLE, 1.0) AS value FROM ps
