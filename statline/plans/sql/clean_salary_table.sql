-- One row per record: salary clipped to quartile fences floored at 0, then mean-filled.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons), recs AS (SELECT DISTINCT * FROM ps),
sf AS (SELECT greatest(a - 1.5 * (b - a), 0) AS low, b + 1.5 * (b - a) AS up FROM (SELECT quantile_cont(salary::DOUBLE, 0.25) AS a, quantile_cont(salary::DOUBLE, 0.75) AS b FROM recs)),
clipped AS (SELECT recs.*, CASE WHEN salary < low THEN low WHEN salary > up THEN up ELSE salary END AS s_clip,
  coalesce(salary < low OR salary > up, false) AS was_clipped, salary IS NULL AS was_imputed FROM recs, sf),
cleaned AS (SELECT record_id, league, coalesce(s_clip, (SELECT avg(s_clip) FROM clipped)) AS salary,
  coalesce(at_bat::DOUBLE, (SELECT avg(at_bat::DOUBLE) FROM clipped)) AS at_bat, coalesce(hits::DOUBLE, (SELECT avg(hits::DOUBLE) FROM clipped)) AS hits, coalesce(hm_run::DOUBLE, (SELECT avg(hm_run::DOUBLE) FROM clipped)) AS hm_run, coalesce(runs::DOUBLE, (SELECT avg(runs::DOUBLE) FROM clipped)) AS runs, coalesce(rbi::DOUBLE, (SELECT avg(rbi::DOUBLE) FROM clipped)) AS rbi, coalesce(walks::DOUBLE, (SELECT avg(walks::DOUBLE) FROM clipped)) AS walks, coalesce(years::DOUBLE, (SELECT avg(years::DOUBLE) FROM clipped)) AS years, coalesce(c_at_bat::DOUBLE, (SELECT avg(c_at_bat::DOUBLE) FROM clipped)) AS c_at_bat, coalesce(c_hits::DOUBLE, (SELECT avg(c_hits::DOUBLE) FROM clipped)) AS c_hits, coalesce(c_hm_run::DOUBLE, (SELECT avg(c_hm_run::DOUBLE) FROM clipped)) AS c_hm_run, coalesce(c_runs::DOUBLE, (SELECT avg(c_runs::DOUBLE) FROM clipped)) AS c_runs, coalesce(c_rbi::DOUBLE, (SELECT avg(c_rbi::DOUBLE) FROM clipped)) AS c_rbi, coalesce(c_walks::DOUBLE, (SELECT avg(c_walks::DOUBLE) FROM clipped)) AS c_walks, coalesce(put_outs::DOUBLE, (SELECT avg(put_outs::DOUBLE) FROM clipped)) AS put_outs, coalesce(assists::DOUBLE, (SELECT avg(assists::DOUBLE) FROM clipped)) AS assists, coalesce(errors::DOUBLE, (SELECT avg(errors::DOUBLE) FROM clipped)) AS errors, was_clipped, was_imputed FROM clipped)
SELECT record_id, salary, at_bat, hits, hm_run, runs, rbi, walks, years, c_at_bat, c_hits, c_hm_run, c_runs, c_rbi, c_walks, put_outs, assists, errors, was_clipped, was_imputed FROM cleaned
