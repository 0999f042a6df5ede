-- Pairwise-complete Pearson r of each count with salary, high above 0.60 in absolute value.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons),
t AS (SELECT 'at_bat' AS "column", (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hits' AS "column", (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hm_run' AS "column", (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'runs' AS "column", (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'rbi' AS "column", (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'walks' AS "column", (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN walks IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(walks::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN walks::DOUBLE END) * stddev_samp(CASE WHEN walks IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'years' AS "column", (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN years::DOUBLE END) > 0 AND stddev_samp(CASE WHEN years IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(years::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN years::DOUBLE END) * stddev_samp(CASE WHEN years IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_at_bat' AS "column", (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN c_at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_at_bat::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN c_at_bat::DOUBLE END) * stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hits' AS "column", (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN c_hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hits IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hits::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN c_hits::DOUBLE END) * stddev_samp(CASE WHEN c_hits IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hm_run' AS "column", (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN c_hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hm_run::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN c_hm_run::DOUBLE END) * stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_runs' AS "column", (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN c_runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_runs IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_runs::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN c_runs::DOUBLE END) * stddev_samp(CASE WHEN c_runs IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_rbi' AS "column", (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN c_rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_rbi::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN c_rbi::DOUBLE END) * stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_walks' AS "column", (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN c_walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_walks IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_walks::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN c_walks::DOUBLE END) * stddev_samp(CASE WHEN c_walks IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'put_outs' AS "column", (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN put_outs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN put_outs IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(put_outs::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN put_outs::DOUBLE END) * stddev_samp(CASE WHEN put_outs IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'assists' AS "column", (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN assists::DOUBLE END) > 0 AND stddev_samp(CASE WHEN assists IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(assists::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN assists::DOUBLE END) * stddev_samp(CASE WHEN assists IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'errors' AS "column", (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN errors::DOUBLE END) > 0 AND stddev_samp(CASE WHEN errors IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(errors::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN errors::DOUBLE END) * stddev_samp(CASE WHEN errors IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r)
SELECT "column", r, CASE WHEN abs(r) > 0.6 THEN 'high' ELSE 'low' END AS level FROM t
