-- Quartiles, whiskers and the count beyond 1.5 IQR for each stat column.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons)
SELECT 'at_bat' AS "column", q1, med AS median, q3,
  (SELECT min(at_bat)::DOUBLE FROM ps WHERE at_bat >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(at_bat)::DOUBLE FROM ps WHERE at_bat <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM ps WHERE at_bat < q1 - 1.5 * (q3 - q1) OR at_bat > q3 + 1.5 * (q3 - q1))::BIGINT AS n_beyond
FROM (SELECT quantile_cont(at_bat::DOUBLE, 0.25) AS q1, quantile_cont(at_bat::DOUBLE, 0.5) AS med, quantile_cont(at_bat::DOUBLE, 0.75) AS q3 FROM ps)
UNION ALL
SELECT 'hits' AS "column", q1, med AS median, q3,
  (SELECT min(hits)::DOUBLE FROM ps WHERE hits >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(hits)::DOUBLE FROM ps WHERE hits <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM ps WHERE hits < q1 - 1.5 * (q3 - q1) OR hits > q3 + 1.5 * (q3 - q1))::BIGINT AS n_beyond
FROM (SELECT quantile_cont(hits::DOUBLE, 0.25) AS q1, quantile_cont(hits::DOUBLE, 0.5) AS med, quantile_cont(hits::DOUBLE, 0.75) AS q3 FROM ps)
UNION ALL
SELECT 'hm_run' AS "column", q1, med AS median, q3,
  (SELECT min(hm_run)::DOUBLE FROM ps WHERE hm_run >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(hm_run)::DOUBLE FROM ps WHERE hm_run <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM ps WHERE hm_run < q1 - 1.5 * (q3 - q1) OR hm_run > q3 + 1.5 * (q3 - q1))::BIGINT AS n_beyond
FROM (SELECT quantile_cont(hm_run::DOUBLE, 0.25) AS q1, quantile_cont(hm_run::DOUBLE, 0.5) AS med, quantile_cont(hm_run::DOUBLE, 0.75) AS q3 FROM ps)
UNION ALL
SELECT 'runs' AS "column", q1, med AS median, q3,
  (SELECT min(runs)::DOUBLE FROM ps WHERE runs >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(runs)::DOUBLE FROM ps WHERE runs <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM ps WHERE runs < q1 - 1.5 * (q3 - q1) OR runs > q3 + 1.5 * (q3 - q1))::BIGINT AS n_beyond
FROM (SELECT quantile_cont(runs::DOUBLE, 0.25) AS q1, quantile_cont(runs::DOUBLE, 0.5) AS med, quantile_cont(runs::DOUBLE, 0.75) AS q3 FROM ps)
UNION ALL
SELECT 'rbi' AS "column", q1, med AS median, q3,
  (SELECT min(rbi)::DOUBLE FROM ps WHERE rbi >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(rbi)::DOUBLE FROM ps WHERE rbi <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM ps WHERE rbi < q1 - 1.5 * (q3 - q1) OR rbi > q3 + 1.5 * (q3 - q1))::BIGINT AS n_beyond
FROM (SELECT quantile_cont(rbi::DOUBLE, 0.25) AS q1, quantile_cont(rbi::DOUBLE, 0.5) AS med, quantile_cont(rbi::DOUBLE, 0.75) AS q3 FROM ps)
UNION ALL
SELECT 'walks' AS "column", q1, med AS median, q3,
  (SELECT min(walks)::DOUBLE FROM ps WHERE walks >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(walks)::DOUBLE FROM ps WHERE walks <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM ps WHERE walks < q1 - 1.5 * (q3 - q1) OR walks > q3 + 1.5 * (q3 - q1))::BIGINT AS n_beyond
FROM (SELECT quantile_cont(walks::DOUBLE, 0.25) AS q1, quantile_cont(walks::DOUBLE, 0.5) AS med, quantile_cont(walks::DOUBLE, 0.75) AS q3 FROM ps)
UNION ALL
SELECT 'years' AS "column", q1, med AS median, q3,
  (SELECT min(years)::DOUBLE FROM ps WHERE years >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(years)::DOUBLE FROM ps WHERE years <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM ps WHERE years < q1 - 1.5 * (q3 - q1) OR years > q3 + 1.5 * (q3 - q1))::BIGINT AS n_beyond
FROM (SELECT quantile_cont(years::DOUBLE, 0.25) AS q1, quantile_cont(years::DOUBLE, 0.5) AS med, quantile_cont(years::DOUBLE, 0.75) AS q3 FROM ps)
UNION ALL
SELECT 'c_at_bat' AS "column", q1, med AS median, q3,
  (SELECT min(c_at_bat)::DOUBLE FROM ps WHERE c_at_bat >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(c_at_bat)::DOUBLE FROM ps WHERE c_at_bat <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM ps WHERE c_at_bat < q1 - 1.5 * (q3 - q1) OR c_at_bat > q3 + 1.5 * (q3 - q1))::BIGINT AS n_beyond
FROM (SELECT quantile_cont(c_at_bat::DOUBLE, 0.25) AS q1, quantile_cont(c_at_bat::DOUBLE, 0.5) AS med, quantile_cont(c_at_bat::DOUBLE, 0.75) AS q3 FROM ps)
UNION ALL
SELECT 'c_hits' AS "column", q1, med AS median, q3,
  (SELECT min(c_hits)::DOUBLE FROM ps WHERE c_hits >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(c_hits)::DOUBLE FROM ps WHERE c_hits <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM ps WHERE c_hits < q1 - 1.5 * (q3 - q1) OR c_hits > q3 + 1.5 * (q3 - q1))::BIGINT AS n_beyond
FROM (SELECT quantile_cont(c_hits::DOUBLE, 0.25) AS q1, quantile_cont(c_hits::DOUBLE, 0.5) AS med, quantile_cont(c_hits::DOUBLE, 0.75) AS q3 FROM ps)
UNION ALL
SELECT 'c_hm_run' AS "column", q1, med AS median, q3,
  (SELECT min(c_hm_run)::DOUBLE FROM ps WHERE c_hm_run >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(c_hm_run)::DOUBLE FROM ps WHERE c_hm_run <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM ps WHERE c_hm_run < q1 - 1.5 * (q3 - q1) OR c_hm_run > q3 + 1.5 * (q3 - q1))::BIGINT AS n_beyond
FROM (SELECT quantile_cont(c_hm_run::DOUBLE, 0.25) AS q1, quantile_cont(c_hm_run::DOUBLE, 0.5) AS med, quantile_cont(c_hm_run::DOUBLE, 0.75) AS q3 FROM ps)
UNION ALL
SELECT 'c_runs' AS "column", q1, med AS median, q3,
  (SELECT min(c_runs)::DOUBLE FROM ps WHERE c_runs >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(c_runs)::DOUBLE FROM ps WHERE c_runs <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM ps WHERE c_runs < q1 - 1.5 * (q3 - q1) OR c_runs > q3 + 1.5 * (q3 - q1))::BIGINT AS n_beyond
FROM (SELECT quantile_cont(c_runs::DOUBLE, 0.25) AS q1, quantile_cont(c_runs::DOUBLE, 0.5) AS med, quantile_cont(c_runs::DOUBLE, 0.75) AS q3 FROM ps)
UNION ALL
SELECT 'c_rbi' AS "column", q1, med AS median, q3,
  (SELECT min(c_rbi)::DOUBLE FROM ps WHERE c_rbi >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(c_rbi)::DOUBLE FROM ps WHERE c_rbi <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM ps WHERE c_rbi < q1 - 1.5 * (q3 - q1) OR c_rbi > q3 + 1.5 * (q3 - q1))::BIGINT AS n_beyond
FROM (SELECT quantile_cont(c_rbi::DOUBLE, 0.25) AS q1, quantile_cont(c_rbi::DOUBLE, 0.5) AS med, quantile_cont(c_rbi::DOUBLE, 0.75) AS q3 FROM ps)
UNION ALL
SELECT 'c_walks' AS "column", q1, med AS median, q3,
  (SELECT min(c_walks)::DOUBLE FROM ps WHERE c_walks >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(c_walks)::DOUBLE FROM ps WHERE c_walks <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM ps WHERE c_walks < q1 - 1.5 * (q3 - q1) OR c_walks > q3 + 1.5 * (q3 - q1))::BIGINT AS n_beyond
FROM (SELECT quantile_cont(c_walks::DOUBLE, 0.25) AS q1, quantile_cont(c_walks::DOUBLE, 0.5) AS med, quantile_cont(c_walks::DOUBLE, 0.75) AS q3 FROM ps)
UNION ALL
SELECT 'put_outs' AS "column", q1, med AS median, q3,
  (SELECT min(put_outs)::DOUBLE FROM ps WHERE put_outs >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(put_outs)::DOUBLE FROM ps WHERE put_outs <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM ps WHERE put_outs < q1 - 1.5 * (q3 - q1) OR put_outs > q3 + 1.5 * (q3 - q1))::BIGINT AS n_beyond
FROM (SELECT quantile_cont(put_outs::DOUBLE, 0.25) AS q1, quantile_cont(put_outs::DOUBLE, 0.5) AS med, quantile_cont(put_outs::DOUBLE, 0.75) AS q3 FROM ps)
UNION ALL
SELECT 'assists' AS "column", q1, med AS median, q3,
  (SELECT min(assists)::DOUBLE FROM ps WHERE assists >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(assists)::DOUBLE FROM ps WHERE assists <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM ps WHERE assists < q1 - 1.5 * (q3 - q1) OR assists > q3 + 1.5 * (q3 - q1))::BIGINT AS n_beyond
FROM (SELECT quantile_cont(assists::DOUBLE, 0.25) AS q1, quantile_cont(assists::DOUBLE, 0.5) AS med, quantile_cont(assists::DOUBLE, 0.75) AS q3 FROM ps)
UNION ALL
SELECT 'errors' AS "column", q1, med AS median, q3,
  (SELECT min(errors)::DOUBLE FROM ps WHERE errors >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(errors)::DOUBLE FROM ps WHERE errors <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM ps WHERE errors < q1 - 1.5 * (q3 - q1) OR errors > q3 + 1.5 * (q3 - q1))::BIGINT AS n_beyond
FROM (SELECT quantile_cont(errors::DOUBLE, 0.25) AS q1, quantile_cont(errors::DOUBLE, 0.5) AS med, quantile_cont(errors::DOUBLE, 0.75) AS q3 FROM ps)
UNION ALL
SELECT 'salary' AS "column", q1, med AS median, q3,
  (SELECT min(salary)::DOUBLE FROM ps WHERE salary >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(salary)::DOUBLE FROM ps WHERE salary <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM ps WHERE salary < q1 - 1.5 * (q3 - q1) OR salary > q3 + 1.5 * (q3 - q1))::BIGINT AS n_beyond
FROM (SELECT quantile_cont(salary::DOUBLE, 0.25) AS q1, quantile_cont(salary::DOUBLE, 0.5) AS med, quantile_cont(salary::DOUBLE, 0.75) AS q3 FROM ps)
