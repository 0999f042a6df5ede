-- The 18 predictors standardised to mean 0 and population deviation 1; salary and tier kept.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons), recs AS (SELECT DISTINCT * FROM ps),
sf AS (SELECT greatest(a - 1.5 * (b - a), 0) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(salary::DOUBLE, 0.25) AS a, quantile_cont(salary::DOUBLE, 0.75) AS b FROM recs)),
clipped AS (SELECT recs.*, CASE WHEN salary < low THEN low WHEN salary > up THEN up ELSE salary END AS s_clip,
  coalesce(salary < low OR salary > up, false) AS was_clipped, salary IS NULL AS was_imputed FROM recs, sf),
cleaned AS (SELECT record_id, league, coalesce(s_clip, (SELECT avg(s_clip) FROM clipped)) AS salary,
  coalesce(at_bat::DOUBLE, (SELECT avg(at_bat::DOUBLE) FROM clipped)) AS at_bat, coalesce(hits::DOUBLE, (SELECT avg(hits::DOUBLE) FROM clipped)) AS hits, coalesce(hm_run::DOUBLE, (SELECT avg(hm_run::DOUBLE) FROM clipped)) AS hm_run, coalesce(runs::DOUBLE, (SELECT avg(runs::DOUBLE) FROM clipped)) AS runs, coalesce(rbi::DOUBLE, (SELECT avg(rbi::DOUBLE) FROM clipped)) AS rbi, coalesce(walks::DOUBLE, (SELECT avg(walks::DOUBLE) FROM clipped)) AS walks, coalesce(years::DOUBLE, (SELECT avg(years::DOUBLE) FROM clipped)) AS years, coalesce(c_at_bat::DOUBLE, (SELECT avg(c_at_bat::DOUBLE) FROM clipped)) AS c_at_bat, coalesce(c_hits::DOUBLE, (SELECT avg(c_hits::DOUBLE) FROM clipped)) AS c_hits, coalesce(c_hm_run::DOUBLE, (SELECT avg(c_hm_run::DOUBLE) FROM clipped)) AS c_hm_run, coalesce(c_runs::DOUBLE, (SELECT avg(c_runs::DOUBLE) FROM clipped)) AS c_runs, coalesce(c_rbi::DOUBLE, (SELECT avg(c_rbi::DOUBLE) FROM clipped)) AS c_rbi, coalesce(c_walks::DOUBLE, (SELECT avg(c_walks::DOUBLE) FROM clipped)) AS c_walks, coalesce(put_outs::DOUBLE, (SELECT avg(put_outs::DOUBLE) FROM clipped)) AS put_outs, coalesce(assists::DOUBLE, (SELECT avg(assists::DOUBLE) FROM clipped)) AS assists, coalesce(errors::DOUBLE, (SELECT avg(errors::DOUBLE) FROM clipped)) AS errors, was_clipped, was_imputed FROM clipped),
d0 AS (SELECT *, CASE WHEN at_bat <> 0 THEN hm_run / at_bat END AS hit_rate, hm_run * walks * c_hm_run * put_outs AS power_product FROM cleaned),
te AS (SELECT quantile_cont(power_product::DOUBLE, 0.2) AS e1, quantile_cont(power_product::DOUBLE, 0.4) AS e2, quantile_cont(power_product::DOUBLE, 0.6) AS e3, quantile_cont(power_product::DOUBLE, 0.8) AS e4 FROM d0),
derived AS (SELECT d0.*, ((power_product > e1)::INTEGER + (power_product > e2)::INTEGER + (power_product > e3)::INTEGER + (power_product > e4)::INTEGER) AS tier_code FROM d0, te)
SELECT record_id, CASE WHEN (SELECT stddev_pop(at_bat) FROM derived) > 0 THEN (at_bat - (SELECT avg(at_bat) FROM derived)) / (SELECT stddev_pop(at_bat) FROM derived) WHEN at_bat IS NOT NULL THEN 0.0 END AS at_bat, CASE WHEN (SELECT stddev_pop(hits) FROM derived) > 0 THEN (hits - (SELECT avg(hits) FROM derived)) / (SELECT stddev_pop(hits) FROM derived) WHEN hits IS NOT NULL THEN 0.0 END AS hits, CASE WHEN (SELECT stddev_pop(hm_run) FROM derived) > 0 THEN (hm_run - (SELECT avg(hm_run) FROM derived)) / (SELECT stddev_pop(hm_run) FROM derived) WHEN hm_run IS NOT NULL THEN 0.0 END AS hm_run, CASE WHEN (SELECT stddev_pop(runs) FROM derived) > 0 THEN (runs - (SELECT avg(runs) FROM derived)) / (SELECT stddev_pop(runs) FROM derived) WHEN runs IS NOT NULL THEN 0.0 END AS runs, CASE WHEN (SELECT stddev_pop(rbi) FROM derived) > 0 THEN (rbi - (SELECT avg(rbi) FROM derived)) / (SELECT stddev_pop(rbi) FROM derived) WHEN rbi IS NOT NULL THEN 0.0 END AS rbi, CASE WHEN (SELECT stddev_pop(walks) FROM derived) > 0 THEN (walks - (SELECT avg(walks) FROM derived)) / (SELECT stddev_pop(walks) FROM derived) WHEN walks IS NOT NULL THEN 0.0 END AS walks, CASE WHEN (SELECT stddev_pop(years) FROM derived) > 0 THEN (years - (SELECT avg(years) FROM derived)) / (SELECT stddev_pop(years) FROM derived) WHEN years IS NOT NULL THEN 0.0 END AS years, CASE WHEN (SELECT stddev_pop(c_at_bat) FROM derived) > 0 THEN (c_at_bat - (SELECT avg(c_at_bat) FROM derived)) / (SELECT stddev_pop(c_at_bat) FROM derived) WHEN c_at_bat IS NOT NULL THEN 0.0 END AS c_at_bat, CASE WHEN (SELECT stddev_pop(c_hits) FROM derived) > 0 THEN (c_hits - (SELECT avg(c_hits) FROM derived)) / (SELECT stddev_pop(c_hits) FROM derived) WHEN c_hits IS NOT NULL THEN 0.0 END AS c_hits, CASE WHEN (SELECT stddev_pop(c_hm_run) FROM derived) > 0 THEN (c_hm_run - (SELECT avg(c_hm_run) FROM derived)) / (SELECT stddev_pop(c_hm_run) FROM derived) WHEN c_hm_run IS NOT NULL THEN 0.0 END AS c_hm_run, CASE WHEN (SELECT stddev_pop(c_runs) FROM derived) > 0 THEN (c_runs - (SELECT avg(c_runs) FROM derived)) / (SELECT stddev_pop(c_runs) FROM derived) WHEN c_runs IS NOT NULL THEN 0.0 END AS c_runs, CASE WHEN (SELECT stddev_pop(c_rbi) FROM derived) > 0 THEN (c_rbi - (SELECT avg(c_rbi) FROM derived)) / (SELECT stddev_pop(c_rbi) FROM derived) WHEN c_rbi IS NOT NULL THEN 0.0 END AS c_rbi, CASE WHEN (SELECT stddev_pop(c_walks) FROM derived) > 0 THEN (c_walks - (SELECT avg(c_walks) FROM derived)) / (SELECT stddev_pop(c_walks) FROM derived) WHEN c_walks IS NOT NULL THEN 0.0 END AS c_walks, CASE WHEN (SELECT stddev_pop(put_outs) FROM derived) > 0 THEN (put_outs - (SELECT avg(put_outs) FROM derived)) / (SELECT stddev_pop(put_outs) FROM derived) WHEN put_outs IS NOT NULL THEN 0.0 END AS put_outs, CASE WHEN (SELECT stddev_pop(assists) FROM derived) > 0 THEN (assists - (SELECT avg(assists) FROM derived)) / (SELECT stddev_pop(assists) FROM derived) WHEN assists IS NOT NULL THEN 0.0 END AS assists, CASE WHEN (SELECT stddev_pop(errors) FROM derived) > 0 THEN (errors - (SELECT avg(errors) FROM derived)) / (SELECT stddev_pop(errors) FROM derived) WHEN errors IS NOT NULL THEN 0.0 END AS errors, CASE WHEN (SELECT stddev_pop(hit_rate) FROM derived) > 0 THEN (hit_rate - (SELECT avg(hit_rate) FROM derived)) / (SELECT stddev_pop(hit_rate) FROM derived) WHEN hit_rate IS NOT NULL THEN 0.0 END AS hit_rate, CASE WHEN (SELECT stddev_pop(power_product) FROM derived) > 0 THEN (power_product - (SELECT avg(power_product) FROM derived)) / (SELECT stddev_pop(power_product) FROM derived) WHEN power_product IS NOT NULL THEN 0.0 END AS power_product, salary, tier_code::INTEGER AS tier_code FROM derived
