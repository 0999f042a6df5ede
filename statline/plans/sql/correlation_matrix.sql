-- Pairwise-complete Pearson r for every ordered pair of stat columns.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons),
m AS (SELECT 'at_bat' AS col_a, 'at_bat' AS col_b, 0 AS pa, 0 AS pb, (SELECT CASE WHEN var_samp(at_bat::DOUBLE) > 0 THEN 1.0 END FROM ps) AS r
UNION ALL SELECT 'at_bat' AS col_a, 'hits' AS col_b, 0 AS pa, 1 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN hits IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN hits::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, hits::DOUBLE) / (stddev_samp(CASE WHEN hits IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN hits::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'at_bat' AS col_a, 'hm_run' AS col_b, 0 AS pa, 2 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN hm_run IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN hm_run::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, hm_run::DOUBLE) / (stddev_samp(CASE WHEN hm_run IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN hm_run::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'at_bat' AS col_a, 'runs' AS col_b, 0 AS pa, 3 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN runs IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, runs::DOUBLE) / (stddev_samp(CASE WHEN runs IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'at_bat' AS col_a, 'rbi' AS col_b, 0 AS pa, 4 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN rbi IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, rbi::DOUBLE) / (stddev_samp(CASE WHEN rbi IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'at_bat' AS col_a, 'walks' AS col_b, 0 AS pa, 5 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN walks IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, walks::DOUBLE) / (stddev_samp(CASE WHEN walks IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'at_bat' AS col_a, 'years' AS col_b, 0 AS pa, 6 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN years IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN years::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, years::DOUBLE) / (stddev_samp(CASE WHEN years IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN years::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'at_bat' AS col_a, 'c_at_bat' AS col_b, 0 AS pa, 7 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_at_bat::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, c_at_bat::DOUBLE) / (stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_at_bat::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'at_bat' AS col_a, 'c_hits' AS col_b, 0 AS pa, 8 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hits IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_hits::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, c_hits::DOUBLE) / (stddev_samp(CASE WHEN c_hits IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_hits::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'at_bat' AS col_a, 'c_hm_run' AS col_b, 0 AS pa, 9 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_hm_run::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, c_hm_run::DOUBLE) / (stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_hm_run::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'at_bat' AS col_a, 'c_runs' AS col_b, 0 AS pa, 10 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_runs IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, c_runs::DOUBLE) / (stddev_samp(CASE WHEN c_runs IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'at_bat' AS col_a, 'c_rbi' AS col_b, 0 AS pa, 11 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, c_rbi::DOUBLE) / (stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'at_bat' AS col_a, 'c_walks' AS col_b, 0 AS pa, 12 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'at_bat' AS col_a, 'put_outs' AS col_b, 0 AS pa, 13 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'at_bat' AS col_a, 'assists' AS col_b, 0 AS pa, 14 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'at_bat' AS col_a, 'errors' AS col_b, 0 AS pa, 15 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'at_bat' AS col_a, 'salary' AS col_b, 0 AS pa, 16 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hits' AS col_a, 'at_bat' AS col_b, 1 AS pa, 0 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN hits IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN hits::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, hits::DOUBLE) / (stddev_samp(CASE WHEN hits IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN hits::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hits' AS col_a, 'hits' AS col_b, 1 AS pa, 1 AS pb, (SELECT CASE WHEN var_samp(hits::DOUBLE) > 0 THEN 1.0 END FROM ps) AS r
UNION ALL SELECT 'hits' AS col_a, 'hm_run' AS col_b, 1 AS pa, 2 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN hm_run IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN hm_run::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, hm_run::DOUBLE) / (stddev_samp(CASE WHEN hm_run IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN hm_run::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hits' AS col_a, 'runs' AS col_b, 1 AS pa, 3 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN runs IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, runs::DOUBLE) / (stddev_samp(CASE WHEN runs IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hits' AS col_a, 'rbi' AS col_b, 1 AS pa, 4 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN rbi IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, rbi::DOUBLE) / (stddev_samp(CASE WHEN rbi IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hits' AS col_a, 'walks' AS col_b, 1 AS pa, 5 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN walks IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, walks::DOUBLE) / (stddev_samp(CASE WHEN walks IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hits' AS col_a, 'years' AS col_b, 1 AS pa, 6 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN years IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN years::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, years::DOUBLE) / (stddev_samp(CASE WHEN years IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN years::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hits' AS col_a, 'c_at_bat' AS col_b, 1 AS pa, 7 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN c_at_bat::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, c_at_bat::DOUBLE) / (stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN c_at_bat::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hits' AS col_a, 'c_hits' AS col_b, 1 AS pa, 8 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hits IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN c_hits::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, c_hits::DOUBLE) / (stddev_samp(CASE WHEN c_hits IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN c_hits::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hits' AS col_a, 'c_hm_run' AS col_b, 1 AS pa, 9 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN c_hm_run::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, c_hm_run::DOUBLE) / (stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN c_hm_run::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hits' AS col_a, 'c_runs' AS col_b, 1 AS pa, 10 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_runs IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN c_runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, c_runs::DOUBLE) / (stddev_samp(CASE WHEN c_runs IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN c_runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hits' AS col_a, 'c_rbi' AS col_b, 1 AS pa, 11 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN c_rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, c_rbi::DOUBLE) / (stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN c_rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hits' AS col_a, 'c_walks' AS col_b, 1 AS pa, 12 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hits' AS col_a, 'put_outs' AS col_b, 1 AS pa, 13 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hits' AS col_a, 'assists' AS col_b, 1 AS pa, 14 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hits' AS col_a, 'errors' AS col_b, 1 AS pa, 15 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hits' AS col_a, 'salary' AS col_b, 1 AS pa, 16 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hm_run' AS col_a, 'at_bat' AS col_b, 2 AS pa, 0 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN hm_run IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN hm_run::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, hm_run::DOUBLE) / (stddev_samp(CASE WHEN hm_run IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN hm_run::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hm_run' AS col_a, 'hits' AS col_b, 2 AS pa, 1 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN hm_run IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN hm_run::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, hm_run::DOUBLE) / (stddev_samp(CASE WHEN hm_run IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN hm_run::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hm_run' AS col_a, 'hm_run' AS col_b, 2 AS pa, 2 AS pb, (SELECT CASE WHEN var_samp(hm_run::DOUBLE) > 0 THEN 1.0 END FROM ps) AS r
UNION ALL SELECT 'hm_run' AS col_a, 'runs' AS col_b, 2 AS pa, 3 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN runs IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, runs::DOUBLE) / (stddev_samp(CASE WHEN runs IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hm_run' AS col_a, 'rbi' AS col_b, 2 AS pa, 4 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN rbi IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, rbi::DOUBLE) / (stddev_samp(CASE WHEN rbi IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hm_run' AS col_a, 'walks' AS col_b, 2 AS pa, 5 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN walks IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, walks::DOUBLE) / (stddev_samp(CASE WHEN walks IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hm_run' AS col_a, 'years' AS col_b, 2 AS pa, 6 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN years IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN years::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, years::DOUBLE) / (stddev_samp(CASE WHEN years IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN years::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hm_run' AS col_a, 'c_at_bat' AS col_b, 2 AS pa, 7 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_at_bat::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, c_at_bat::DOUBLE) / (stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_at_bat::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hm_run' AS col_a, 'c_hits' AS col_b, 2 AS pa, 8 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hits IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_hits::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, c_hits::DOUBLE) / (stddev_samp(CASE WHEN c_hits IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_hits::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hm_run' AS col_a, 'c_hm_run' AS col_b, 2 AS pa, 9 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_hm_run::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, c_hm_run::DOUBLE) / (stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_hm_run::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hm_run' AS col_a, 'c_runs' AS col_b, 2 AS pa, 10 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_runs IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, c_runs::DOUBLE) / (stddev_samp(CASE WHEN c_runs IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hm_run' AS col_a, 'c_rbi' AS col_b, 2 AS pa, 11 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, c_rbi::DOUBLE) / (stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hm_run' AS col_a, 'c_walks' AS col_b, 2 AS pa, 12 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hm_run' AS col_a, 'put_outs' AS col_b, 2 AS pa, 13 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hm_run' AS col_a, 'assists' AS col_b, 2 AS pa, 14 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hm_run' AS col_a, 'errors' AS col_b, 2 AS pa, 15 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'hm_run' AS col_a, 'salary' AS col_b, 2 AS pa, 16 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'runs' AS col_a, 'at_bat' AS col_b, 3 AS pa, 0 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN runs IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, runs::DOUBLE) / (stddev_samp(CASE WHEN runs IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'runs' AS col_a, 'hits' AS col_b, 3 AS pa, 1 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN runs IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, runs::DOUBLE) / (stddev_samp(CASE WHEN runs IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'runs' AS col_a, 'hm_run' AS col_b, 3 AS pa, 2 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN runs IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, runs::DOUBLE) / (stddev_samp(CASE WHEN runs IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'runs' AS col_a, 'runs' AS col_b, 3 AS pa, 3 AS pb, (SELECT CASE WHEN var_samp(runs::DOUBLE) > 0 THEN 1.0 END FROM ps) AS r
UNION ALL SELECT 'runs' AS col_a, 'rbi' AS col_b, 3 AS pa, 4 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN rbi IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, rbi::DOUBLE) / (stddev_samp(CASE WHEN rbi IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'runs' AS col_a, 'walks' AS col_b, 3 AS pa, 5 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN walks IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, walks::DOUBLE) / (stddev_samp(CASE WHEN walks IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'runs' AS col_a, 'years' AS col_b, 3 AS pa, 6 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN years IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN years::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, years::DOUBLE) / (stddev_samp(CASE WHEN years IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN years::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'runs' AS col_a, 'c_at_bat' AS col_b, 3 AS pa, 7 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN c_at_bat::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, c_at_bat::DOUBLE) / (stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN c_at_bat::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'runs' AS col_a, 'c_hits' AS col_b, 3 AS pa, 8 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hits IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN c_hits::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, c_hits::DOUBLE) / (stddev_samp(CASE WHEN c_hits IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN c_hits::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'runs' AS col_a, 'c_hm_run' AS col_b, 3 AS pa, 9 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN c_hm_run::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, c_hm_run::DOUBLE) / (stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN c_hm_run::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'runs' AS col_a, 'c_runs' AS col_b, 3 AS pa, 10 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_runs IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN c_runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, c_runs::DOUBLE) / (stddev_samp(CASE WHEN c_runs IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN c_runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'runs' AS col_a, 'c_rbi' AS col_b, 3 AS pa, 11 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN c_rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, c_rbi::DOUBLE) / (stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN c_rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'runs' AS col_a, 'c_walks' AS col_b, 3 AS pa, 12 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'runs' AS col_a, 'put_outs' AS col_b, 3 AS pa, 13 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'runs' AS col_a, 'assists' AS col_b, 3 AS pa, 14 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'runs' AS col_a, 'errors' AS col_b, 3 AS pa, 15 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'runs' AS col_a, 'salary' AS col_b, 3 AS pa, 16 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'rbi' AS col_a, 'at_bat' AS col_b, 4 AS pa, 0 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN rbi IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, rbi::DOUBLE) / (stddev_samp(CASE WHEN rbi IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'rbi' AS col_a, 'hits' AS col_b, 4 AS pa, 1 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN rbi IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, rbi::DOUBLE) / (stddev_samp(CASE WHEN rbi IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'rbi' AS col_a, 'hm_run' AS col_b, 4 AS pa, 2 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN rbi IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, rbi::DOUBLE) / (stddev_samp(CASE WHEN rbi IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'rbi' AS col_a, 'runs' AS col_b, 4 AS pa, 3 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN rbi IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, rbi::DOUBLE) / (stddev_samp(CASE WHEN rbi IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'rbi' AS col_a, 'rbi' AS col_b, 4 AS pa, 4 AS pb, (SELECT CASE WHEN var_samp(rbi::DOUBLE) > 0 THEN 1.0 END FROM ps) AS r
UNION ALL SELECT 'rbi' AS col_a, 'walks' AS col_b, 4 AS pa, 5 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN walks IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, walks::DOUBLE) / (stddev_samp(CASE WHEN walks IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'rbi' AS col_a, 'years' AS col_b, 4 AS pa, 6 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN years IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN years::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, years::DOUBLE) / (stddev_samp(CASE WHEN years IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN years::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'rbi' AS col_a, 'c_at_bat' AS col_b, 4 AS pa, 7 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_at_bat::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, c_at_bat::DOUBLE) / (stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_at_bat::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'rbi' AS col_a, 'c_hits' AS col_b, 4 AS pa, 8 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hits IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_hits::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, c_hits::DOUBLE) / (stddev_samp(CASE WHEN c_hits IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_hits::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'rbi' AS col_a, 'c_hm_run' AS col_b, 4 AS pa, 9 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_hm_run::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, c_hm_run::DOUBLE) / (stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_hm_run::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'rbi' AS col_a, 'c_runs' AS col_b, 4 AS pa, 10 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_runs IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, c_runs::DOUBLE) / (stddev_samp(CASE WHEN c_runs IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'rbi' AS col_a, 'c_rbi' AS col_b, 4 AS pa, 11 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, c_rbi::DOUBLE) / (stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'rbi' AS col_a, 'c_walks' AS col_b, 4 AS pa, 12 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'rbi' AS col_a, 'put_outs' AS col_b, 4 AS pa, 13 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'rbi' AS col_a, 'assists' AS col_b, 4 AS pa, 14 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'rbi' AS col_a, 'errors' AS col_b, 4 AS pa, 15 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'rbi' AS col_a, 'salary' AS col_b, 4 AS pa, 16 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'walks' AS col_a, 'at_bat' AS col_b, 5 AS pa, 0 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN walks IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, walks::DOUBLE) / (stddev_samp(CASE WHEN walks IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'walks' AS col_a, 'hits' AS col_b, 5 AS pa, 1 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN walks IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, walks::DOUBLE) / (stddev_samp(CASE WHEN walks IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'walks' AS col_a, 'hm_run' AS col_b, 5 AS pa, 2 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN walks IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, walks::DOUBLE) / (stddev_samp(CASE WHEN walks IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'walks' AS col_a, 'runs' AS col_b, 5 AS pa, 3 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN walks IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, walks::DOUBLE) / (stddev_samp(CASE WHEN walks IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'walks' AS col_a, 'rbi' AS col_b, 5 AS pa, 4 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN walks IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, walks::DOUBLE) / (stddev_samp(CASE WHEN walks IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'walks' AS col_a, 'walks' AS col_b, 5 AS pa, 5 AS pb, (SELECT CASE WHEN var_samp(walks::DOUBLE) > 0 THEN 1.0 END FROM ps) AS r
UNION ALL SELECT 'walks' AS col_a, 'years' AS col_b, 5 AS pa, 6 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN years IS NOT NULL THEN walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN walks IS NOT NULL THEN years::DOUBLE END) > 0
  THEN greatest(least(covar_samp(walks::DOUBLE, years::DOUBLE) / (stddev_samp(CASE WHEN years IS NOT NULL THEN walks::DOUBLE END) * stddev_samp(CASE WHEN walks IS NOT NULL THEN years::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'walks' AS col_a, 'c_at_bat' AS col_b, 5 AS pa, 7 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN walks IS NOT NULL THEN c_at_bat::DOUBLE END) > 0
  THEN greatest(least(covar_samp(walks::DOUBLE, c_at_bat::DOUBLE) / (stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN walks::DOUBLE END) * stddev_samp(CASE WHEN walks IS NOT NULL THEN c_at_bat::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'walks' AS col_a, 'c_hits' AS col_b, 5 AS pa, 8 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hits IS NOT NULL THEN walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN walks IS NOT NULL THEN c_hits::DOUBLE END) > 0
  THEN greatest(least(covar_samp(walks::DOUBLE, c_hits::DOUBLE) / (stddev_samp(CASE WHEN c_hits IS NOT NULL THEN walks::DOUBLE END) * stddev_samp(CASE WHEN walks IS NOT NULL THEN c_hits::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'walks' AS col_a, 'c_hm_run' AS col_b, 5 AS pa, 9 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN walks IS NOT NULL THEN c_hm_run::DOUBLE END) > 0
  THEN greatest(least(covar_samp(walks::DOUBLE, c_hm_run::DOUBLE) / (stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN walks::DOUBLE END) * stddev_samp(CASE WHEN walks IS NOT NULL THEN c_hm_run::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'walks' AS col_a, 'c_runs' AS col_b, 5 AS pa, 10 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_runs IS NOT NULL THEN walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN walks IS NOT NULL THEN c_runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(walks::DOUBLE, c_runs::DOUBLE) / (stddev_samp(CASE WHEN c_runs IS NOT NULL THEN walks::DOUBLE END) * stddev_samp(CASE WHEN walks IS NOT NULL THEN c_runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'walks' AS col_a, 'c_rbi' AS col_b, 5 AS pa, 11 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN walks IS NOT NULL THEN c_rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(walks::DOUBLE, c_rbi::DOUBLE) / (stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN walks::DOUBLE END) * stddev_samp(CASE WHEN walks IS NOT NULL THEN c_rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'walks' AS col_a, 'c_walks' AS col_b, 5 AS pa, 12 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN walks IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(walks::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN walks::DOUBLE END) * stddev_samp(CASE WHEN walks IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'walks' AS col_a, 'put_outs' AS col_b, 5 AS pa, 13 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN walks IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(walks::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN walks::DOUBLE END) * stddev_samp(CASE WHEN walks IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'walks' AS col_a, 'assists' AS col_b, 5 AS pa, 14 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN walks IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(walks::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN walks::DOUBLE END) * stddev_samp(CASE WHEN walks IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'walks' AS col_a, 'errors' AS col_b, 5 AS pa, 15 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN walks IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(walks::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN walks::DOUBLE END) * stddev_samp(CASE WHEN walks IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'walks' AS col_a, 'salary' AS col_b, 5 AS pa, 16 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN walks IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(walks::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN walks::DOUBLE END) * stddev_samp(CASE WHEN walks IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'years' AS col_a, 'at_bat' AS col_b, 6 AS pa, 0 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN years IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN years::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, years::DOUBLE) / (stddev_samp(CASE WHEN years IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN years::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'years' AS col_a, 'hits' AS col_b, 6 AS pa, 1 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN years IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN years::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, years::DOUBLE) / (stddev_samp(CASE WHEN years IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN years::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'years' AS col_a, 'hm_run' AS col_b, 6 AS pa, 2 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN years IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN years::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, years::DOUBLE) / (stddev_samp(CASE WHEN years IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN years::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'years' AS col_a, 'runs' AS col_b, 6 AS pa, 3 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN years IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN years::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, years::DOUBLE) / (stddev_samp(CASE WHEN years IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN years::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'years' AS col_a, 'rbi' AS col_b, 6 AS pa, 4 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN years IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN years::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, years::DOUBLE) / (stddev_samp(CASE WHEN years IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN years::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'years' AS col_a, 'walks' AS col_b, 6 AS pa, 5 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN years IS NOT NULL THEN walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN walks IS NOT NULL THEN years::DOUBLE END) > 0
  THEN greatest(least(covar_samp(walks::DOUBLE, years::DOUBLE) / (stddev_samp(CASE WHEN years IS NOT NULL THEN walks::DOUBLE END) * stddev_samp(CASE WHEN walks IS NOT NULL THEN years::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'years' AS col_a, 'years' AS col_b, 6 AS pa, 6 AS pb, (SELECT CASE WHEN var_samp(years::DOUBLE) > 0 THEN 1.0 END FROM ps) AS r
UNION ALL SELECT 'years' AS col_a, 'c_at_bat' AS col_b, 6 AS pa, 7 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN years::DOUBLE END) > 0 AND stddev_samp(CASE WHEN years IS NOT NULL THEN c_at_bat::DOUBLE END) > 0
  THEN greatest(least(covar_samp(years::DOUBLE, c_at_bat::DOUBLE) / (stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN years::DOUBLE END) * stddev_samp(CASE WHEN years IS NOT NULL THEN c_at_bat::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'years' AS col_a, 'c_hits' AS col_b, 6 AS pa, 8 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hits IS NOT NULL THEN years::DOUBLE END) > 0 AND stddev_samp(CASE WHEN years IS NOT NULL THEN c_hits::DOUBLE END) > 0
  THEN greatest(least(covar_samp(years::DOUBLE, c_hits::DOUBLE) / (stddev_samp(CASE WHEN c_hits IS NOT NULL THEN years::DOUBLE END) * stddev_samp(CASE WHEN years IS NOT NULL THEN c_hits::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'years' AS col_a, 'c_hm_run' AS col_b, 6 AS pa, 9 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN years::DOUBLE END) > 0 AND stddev_samp(CASE WHEN years IS NOT NULL THEN c_hm_run::DOUBLE END) > 0
  THEN greatest(least(covar_samp(years::DOUBLE, c_hm_run::DOUBLE) / (stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN years::DOUBLE END) * stddev_samp(CASE WHEN years IS NOT NULL THEN c_hm_run::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'years' AS col_a, 'c_runs' AS col_b, 6 AS pa, 10 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_runs IS NOT NULL THEN years::DOUBLE END) > 0 AND stddev_samp(CASE WHEN years IS NOT NULL THEN c_runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(years::DOUBLE, c_runs::DOUBLE) / (stddev_samp(CASE WHEN c_runs IS NOT NULL THEN years::DOUBLE END) * stddev_samp(CASE WHEN years IS NOT NULL THEN c_runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'years' AS col_a, 'c_rbi' AS col_b, 6 AS pa, 11 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN years::DOUBLE END) > 0 AND stddev_samp(CASE WHEN years IS NOT NULL THEN c_rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(years::DOUBLE, c_rbi::DOUBLE) / (stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN years::DOUBLE END) * stddev_samp(CASE WHEN years IS NOT NULL THEN c_rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'years' AS col_a, 'c_walks' AS col_b, 6 AS pa, 12 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN years::DOUBLE END) > 0 AND stddev_samp(CASE WHEN years IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(years::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN years::DOUBLE END) * stddev_samp(CASE WHEN years IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'years' AS col_a, 'put_outs' AS col_b, 6 AS pa, 13 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN years::DOUBLE END) > 0 AND stddev_samp(CASE WHEN years IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(years::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN years::DOUBLE END) * stddev_samp(CASE WHEN years IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'years' AS col_a, 'assists' AS col_b, 6 AS pa, 14 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN years::DOUBLE END) > 0 AND stddev_samp(CASE WHEN years IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(years::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN years::DOUBLE END) * stddev_samp(CASE WHEN years IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'years' AS col_a, 'errors' AS col_b, 6 AS pa, 15 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN years::DOUBLE END) > 0 AND stddev_samp(CASE WHEN years IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(years::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN years::DOUBLE END) * stddev_samp(CASE WHEN years IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'years' AS col_a, 'salary' AS col_b, 6 AS pa, 16 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN years::DOUBLE END) > 0 AND stddev_samp(CASE WHEN years IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(years::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN years::DOUBLE END) * stddev_samp(CASE WHEN years IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_at_bat' AS col_a, 'at_bat' AS col_b, 7 AS pa, 0 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_at_bat::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, c_at_bat::DOUBLE) / (stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_at_bat::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_at_bat' AS col_a, 'hits' AS col_b, 7 AS pa, 1 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN c_at_bat::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, c_at_bat::DOUBLE) / (stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN c_at_bat::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_at_bat' AS col_a, 'hm_run' AS col_b, 7 AS pa, 2 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_at_bat::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, c_at_bat::DOUBLE) / (stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_at_bat::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_at_bat' AS col_a, 'runs' AS col_b, 7 AS pa, 3 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN c_at_bat::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, c_at_bat::DOUBLE) / (stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN c_at_bat::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_at_bat' AS col_a, 'rbi' AS col_b, 7 AS pa, 4 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_at_bat::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, c_at_bat::DOUBLE) / (stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_at_bat::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_at_bat' AS col_a, 'walks' AS col_b, 7 AS pa, 5 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN walks IS NOT NULL THEN c_at_bat::DOUBLE END) > 0
  THEN greatest(least(covar_samp(walks::DOUBLE, c_at_bat::DOUBLE) / (stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN walks::DOUBLE END) * stddev_samp(CASE WHEN walks IS NOT NULL THEN c_at_bat::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_at_bat' AS col_a, 'years' AS col_b, 7 AS pa, 6 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN years::DOUBLE END) > 0 AND stddev_samp(CASE WHEN years IS NOT NULL THEN c_at_bat::DOUBLE END) > 0
  THEN greatest(least(covar_samp(years::DOUBLE, c_at_bat::DOUBLE) / (stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN years::DOUBLE END) * stddev_samp(CASE WHEN years IS NOT NULL THEN c_at_bat::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_at_bat' AS col_a, 'c_at_bat' AS col_b, 7 AS pa, 7 AS pb, (SELECT CASE WHEN var_samp(c_at_bat::DOUBLE) > 0 THEN 1.0 END FROM ps) AS r
UNION ALL SELECT 'c_at_bat' AS col_a, 'c_hits' AS col_b, 7 AS pa, 8 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hits IS NOT NULL THEN c_at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN c_hits::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_at_bat::DOUBLE, c_hits::DOUBLE) / (stddev_samp(CASE WHEN c_hits IS NOT NULL THEN c_at_bat::DOUBLE END) * stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN c_hits::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_at_bat' AS col_a, 'c_hm_run' AS col_b, 7 AS pa, 9 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN c_at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN c_hm_run::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_at_bat::DOUBLE, c_hm_run::DOUBLE) / (stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN c_at_bat::DOUBLE END) * stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN c_hm_run::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_at_bat' AS col_a, 'c_runs' AS col_b, 7 AS pa, 10 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_runs IS NOT NULL THEN c_at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN c_runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_at_bat::DOUBLE, c_runs::DOUBLE) / (stddev_samp(CASE WHEN c_runs IS NOT NULL THEN c_at_bat::DOUBLE END) * stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN c_runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_at_bat' AS col_a, 'c_rbi' AS col_b, 7 AS pa, 11 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN c_at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN c_rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_at_bat::DOUBLE, c_rbi::DOUBLE) / (stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN c_at_bat::DOUBLE END) * stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN c_rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_at_bat' AS col_a, 'c_walks' AS col_b, 7 AS pa, 12 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN c_at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_at_bat::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN c_at_bat::DOUBLE END) * stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_at_bat' AS col_a, 'put_outs' AS col_b, 7 AS pa, 13 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_at_bat::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_at_bat::DOUBLE END) * stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_at_bat' AS col_a, 'assists' AS col_b, 7 AS pa, 14 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN c_at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_at_bat::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN c_at_bat::DOUBLE END) * stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_at_bat' AS col_a, 'errors' AS col_b, 7 AS pa, 15 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN c_at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_at_bat::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN c_at_bat::DOUBLE END) * stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_at_bat' AS col_a, 'salary' AS col_b, 7 AS pa, 16 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN c_at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_at_bat::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN c_at_bat::DOUBLE END) * stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hits' AS col_a, 'at_bat' AS col_b, 8 AS pa, 0 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hits IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_hits::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, c_hits::DOUBLE) / (stddev_samp(CASE WHEN c_hits IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_hits::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hits' AS col_a, 'hits' AS col_b, 8 AS pa, 1 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hits IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN c_hits::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, c_hits::DOUBLE) / (stddev_samp(CASE WHEN c_hits IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN c_hits::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hits' AS col_a, 'hm_run' AS col_b, 8 AS pa, 2 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hits IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_hits::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, c_hits::DOUBLE) / (stddev_samp(CASE WHEN c_hits IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_hits::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hits' AS col_a, 'runs' AS col_b, 8 AS pa, 3 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hits IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN c_hits::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, c_hits::DOUBLE) / (stddev_samp(CASE WHEN c_hits IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN c_hits::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hits' AS col_a, 'rbi' AS col_b, 8 AS pa, 4 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hits IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_hits::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, c_hits::DOUBLE) / (stddev_samp(CASE WHEN c_hits IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_hits::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hits' AS col_a, 'walks' AS col_b, 8 AS pa, 5 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hits IS NOT NULL THEN walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN walks IS NOT NULL THEN c_hits::DOUBLE END) > 0
  THEN greatest(least(covar_samp(walks::DOUBLE, c_hits::DOUBLE) / (stddev_samp(CASE WHEN c_hits IS NOT NULL THEN walks::DOUBLE END) * stddev_samp(CASE WHEN walks IS NOT NULL THEN c_hits::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hits' AS col_a, 'years' AS col_b, 8 AS pa, 6 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hits IS NOT NULL THEN years::DOUBLE END) > 0 AND stddev_samp(CASE WHEN years IS NOT NULL THEN c_hits::DOUBLE END) > 0
  THEN greatest(least(covar_samp(years::DOUBLE, c_hits::DOUBLE) / (stddev_samp(CASE WHEN c_hits IS NOT NULL THEN years::DOUBLE END) * stddev_samp(CASE WHEN years IS NOT NULL THEN c_hits::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hits' AS col_a, 'c_at_bat' AS col_b, 8 AS pa, 7 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hits IS NOT NULL THEN c_at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN c_hits::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_at_bat::DOUBLE, c_hits::DOUBLE) / (stddev_samp(CASE WHEN c_hits IS NOT NULL THEN c_at_bat::DOUBLE END) * stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN c_hits::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hits' AS col_a, 'c_hits' AS col_b, 8 AS pa, 8 AS pb, (SELECT CASE WHEN var_samp(c_hits::DOUBLE) > 0 THEN 1.0 END FROM ps) AS r
UNION ALL SELECT 'c_hits' AS col_a, 'c_hm_run' AS col_b, 8 AS pa, 9 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN c_hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hits IS NOT NULL THEN c_hm_run::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hits::DOUBLE, c_hm_run::DOUBLE) / (stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN c_hits::DOUBLE END) * stddev_samp(CASE WHEN c_hits IS NOT NULL THEN c_hm_run::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hits' AS col_a, 'c_runs' AS col_b, 8 AS pa, 10 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_runs IS NOT NULL THEN c_hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hits IS NOT NULL THEN c_runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hits::DOUBLE, c_runs::DOUBLE) / (stddev_samp(CASE WHEN c_runs IS NOT NULL THEN c_hits::DOUBLE END) * stddev_samp(CASE WHEN c_hits IS NOT NULL THEN c_runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hits' AS col_a, 'c_rbi' AS col_b, 8 AS pa, 11 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN c_hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hits IS NOT NULL THEN c_rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hits::DOUBLE, c_rbi::DOUBLE) / (stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN c_hits::DOUBLE END) * stddev_samp(CASE WHEN c_hits IS NOT NULL THEN c_rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hits' AS col_a, 'c_walks' AS col_b, 8 AS pa, 12 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN c_hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hits IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hits::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN c_hits::DOUBLE END) * stddev_samp(CASE WHEN c_hits IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hits' AS col_a, 'put_outs' AS col_b, 8 AS pa, 13 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hits IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hits::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_hits::DOUBLE END) * stddev_samp(CASE WHEN c_hits IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hits' AS col_a, 'assists' AS col_b, 8 AS pa, 14 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN c_hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hits IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hits::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN c_hits::DOUBLE END) * stddev_samp(CASE WHEN c_hits IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hits' AS col_a, 'errors' AS col_b, 8 AS pa, 15 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN c_hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hits IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hits::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN c_hits::DOUBLE END) * stddev_samp(CASE WHEN c_hits IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hits' AS col_a, 'salary' AS col_b, 8 AS pa, 16 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN c_hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hits IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hits::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN c_hits::DOUBLE END) * stddev_samp(CASE WHEN c_hits IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hm_run' AS col_a, 'at_bat' AS col_b, 9 AS pa, 0 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_hm_run::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, c_hm_run::DOUBLE) / (stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_hm_run::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hm_run' AS col_a, 'hits' AS col_b, 9 AS pa, 1 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN c_hm_run::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, c_hm_run::DOUBLE) / (stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN c_hm_run::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hm_run' AS col_a, 'hm_run' AS col_b, 9 AS pa, 2 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_hm_run::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, c_hm_run::DOUBLE) / (stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_hm_run::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hm_run' AS col_a, 'runs' AS col_b, 9 AS pa, 3 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN c_hm_run::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, c_hm_run::DOUBLE) / (stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN c_hm_run::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hm_run' AS col_a, 'rbi' AS col_b, 9 AS pa, 4 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_hm_run::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, c_hm_run::DOUBLE) / (stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_hm_run::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hm_run' AS col_a, 'walks' AS col_b, 9 AS pa, 5 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN walks IS NOT NULL THEN c_hm_run::DOUBLE END) > 0
  THEN greatest(least(covar_samp(walks::DOUBLE, c_hm_run::DOUBLE) / (stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN walks::DOUBLE END) * stddev_samp(CASE WHEN walks IS NOT NULL THEN c_hm_run::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hm_run' AS col_a, 'years' AS col_b, 9 AS pa, 6 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN years::DOUBLE END) > 0 AND stddev_samp(CASE WHEN years IS NOT NULL THEN c_hm_run::DOUBLE END) > 0
  THEN greatest(least(covar_samp(years::DOUBLE, c_hm_run::DOUBLE) / (stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN years::DOUBLE END) * stddev_samp(CASE WHEN years IS NOT NULL THEN c_hm_run::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hm_run' AS col_a, 'c_at_bat' AS col_b, 9 AS pa, 7 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN c_at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN c_hm_run::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_at_bat::DOUBLE, c_hm_run::DOUBLE) / (stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN c_at_bat::DOUBLE END) * stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN c_hm_run::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hm_run' AS col_a, 'c_hits' AS col_b, 9 AS pa, 8 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN c_hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hits IS NOT NULL THEN c_hm_run::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hits::DOUBLE, c_hm_run::DOUBLE) / (stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN c_hits::DOUBLE END) * stddev_samp(CASE WHEN c_hits IS NOT NULL THEN c_hm_run::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hm_run' AS col_a, 'c_hm_run' AS col_b, 9 AS pa, 9 AS pb, (SELECT CASE WHEN var_samp(c_hm_run::DOUBLE) > 0 THEN 1.0 END FROM ps) AS r
UNION ALL SELECT 'c_hm_run' AS col_a, 'c_runs' AS col_b, 9 AS pa, 10 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_runs IS NOT NULL THEN c_hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN c_runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hm_run::DOUBLE, c_runs::DOUBLE) / (stddev_samp(CASE WHEN c_runs IS NOT NULL THEN c_hm_run::DOUBLE END) * stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN c_runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hm_run' AS col_a, 'c_rbi' AS col_b, 9 AS pa, 11 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN c_hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN c_rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hm_run::DOUBLE, c_rbi::DOUBLE) / (stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN c_hm_run::DOUBLE END) * stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN c_rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hm_run' AS col_a, 'c_walks' AS col_b, 9 AS pa, 12 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN c_hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hm_run::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN c_hm_run::DOUBLE END) * stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hm_run' AS col_a, 'put_outs' AS col_b, 9 AS pa, 13 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hm_run::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_hm_run::DOUBLE END) * stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hm_run' AS col_a, 'assists' AS col_b, 9 AS pa, 14 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN c_hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hm_run::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN c_hm_run::DOUBLE END) * stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hm_run' AS col_a, 'errors' AS col_b, 9 AS pa, 15 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN c_hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hm_run::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN c_hm_run::DOUBLE END) * stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_hm_run' AS col_a, 'salary' AS col_b, 9 AS pa, 16 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN c_hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hm_run::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN c_hm_run::DOUBLE END) * stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_runs' AS col_a, 'at_bat' AS col_b, 10 AS pa, 0 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_runs IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, c_runs::DOUBLE) / (stddev_samp(CASE WHEN c_runs IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_runs' AS col_a, 'hits' AS col_b, 10 AS pa, 1 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_runs IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN c_runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, c_runs::DOUBLE) / (stddev_samp(CASE WHEN c_runs IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN c_runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_runs' AS col_a, 'hm_run' AS col_b, 10 AS pa, 2 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_runs IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, c_runs::DOUBLE) / (stddev_samp(CASE WHEN c_runs IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_runs' AS col_a, 'runs' AS col_b, 10 AS pa, 3 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_runs IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN c_runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, c_runs::DOUBLE) / (stddev_samp(CASE WHEN c_runs IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN c_runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_runs' AS col_a, 'rbi' AS col_b, 10 AS pa, 4 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_runs IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, c_runs::DOUBLE) / (stddev_samp(CASE WHEN c_runs IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_runs' AS col_a, 'walks' AS col_b, 10 AS pa, 5 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_runs IS NOT NULL THEN walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN walks IS NOT NULL THEN c_runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(walks::DOUBLE, c_runs::DOUBLE) / (stddev_samp(CASE WHEN c_runs IS NOT NULL THEN walks::DOUBLE END) * stddev_samp(CASE WHEN walks IS NOT NULL THEN c_runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_runs' AS col_a, 'years' AS col_b, 10 AS pa, 6 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_runs IS NOT NULL THEN years::DOUBLE END) > 0 AND stddev_samp(CASE WHEN years IS NOT NULL THEN c_runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(years::DOUBLE, c_runs::DOUBLE) / (stddev_samp(CASE WHEN c_runs IS NOT NULL THEN years::DOUBLE END) * stddev_samp(CASE WHEN years IS NOT NULL THEN c_runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_runs' AS col_a, 'c_at_bat' AS col_b, 10 AS pa, 7 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_runs IS NOT NULL THEN c_at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN c_runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_at_bat::DOUBLE, c_runs::DOUBLE) / (stddev_samp(CASE WHEN c_runs IS NOT NULL THEN c_at_bat::DOUBLE END) * stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN c_runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_runs' AS col_a, 'c_hits' AS col_b, 10 AS pa, 8 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_runs IS NOT NULL THEN c_hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hits IS NOT NULL THEN c_runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hits::DOUBLE, c_runs::DOUBLE) / (stddev_samp(CASE WHEN c_runs IS NOT NULL THEN c_hits::DOUBLE END) * stddev_samp(CASE WHEN c_hits IS NOT NULL THEN c_runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_runs' AS col_a, 'c_hm_run' AS col_b, 10 AS pa, 9 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_runs IS NOT NULL THEN c_hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN c_runs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hm_run::DOUBLE, c_runs::DOUBLE) / (stddev_samp(CASE WHEN c_runs IS NOT NULL THEN c_hm_run::DOUBLE END) * stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN c_runs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_runs' AS col_a, 'c_runs' AS col_b, 10 AS pa, 10 AS pb, (SELECT CASE WHEN var_samp(c_runs::DOUBLE) > 0 THEN 1.0 END FROM ps) AS r
UNION ALL SELECT 'c_runs' AS col_a, 'c_rbi' AS col_b, 10 AS pa, 11 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN c_runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_runs IS NOT NULL THEN c_rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_runs::DOUBLE, c_rbi::DOUBLE) / (stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN c_runs::DOUBLE END) * stddev_samp(CASE WHEN c_runs IS NOT NULL THEN c_rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_runs' AS col_a, 'c_walks' AS col_b, 10 AS pa, 12 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN c_runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_runs IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_runs::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN c_runs::DOUBLE END) * stddev_samp(CASE WHEN c_runs IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_runs' AS col_a, 'put_outs' AS col_b, 10 AS pa, 13 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_runs IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_runs::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_runs::DOUBLE END) * stddev_samp(CASE WHEN c_runs IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_runs' AS col_a, 'assists' AS col_b, 10 AS pa, 14 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN c_runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_runs IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_runs::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN c_runs::DOUBLE END) * stddev_samp(CASE WHEN c_runs IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_runs' AS col_a, 'errors' AS col_b, 10 AS pa, 15 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN c_runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_runs IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_runs::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN c_runs::DOUBLE END) * stddev_samp(CASE WHEN c_runs IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_runs' AS col_a, 'salary' AS col_b, 10 AS pa, 16 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN c_runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_runs IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_runs::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN c_runs::DOUBLE END) * stddev_samp(CASE WHEN c_runs IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_rbi' AS col_a, 'at_bat' AS col_b, 11 AS pa, 0 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, c_rbi::DOUBLE) / (stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_rbi' AS col_a, 'hits' AS col_b, 11 AS pa, 1 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN c_rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, c_rbi::DOUBLE) / (stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN c_rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_rbi' AS col_a, 'hm_run' AS col_b, 11 AS pa, 2 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, c_rbi::DOUBLE) / (stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_rbi' AS col_a, 'runs' AS col_b, 11 AS pa, 3 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN c_rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, c_rbi::DOUBLE) / (stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN c_rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_rbi' AS col_a, 'rbi' AS col_b, 11 AS pa, 4 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, c_rbi::DOUBLE) / (stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_rbi' AS col_a, 'walks' AS col_b, 11 AS pa, 5 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN walks IS NOT NULL THEN c_rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(walks::DOUBLE, c_rbi::DOUBLE) / (stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN walks::DOUBLE END) * stddev_samp(CASE WHEN walks IS NOT NULL THEN c_rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_rbi' AS col_a, 'years' AS col_b, 11 AS pa, 6 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN years::DOUBLE END) > 0 AND stddev_samp(CASE WHEN years IS NOT NULL THEN c_rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(years::DOUBLE, c_rbi::DOUBLE) / (stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN years::DOUBLE END) * stddev_samp(CASE WHEN years IS NOT NULL THEN c_rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_rbi' AS col_a, 'c_at_bat' AS col_b, 11 AS pa, 7 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN c_at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN c_rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_at_bat::DOUBLE, c_rbi::DOUBLE) / (stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN c_at_bat::DOUBLE END) * stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN c_rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_rbi' AS col_a, 'c_hits' AS col_b, 11 AS pa, 8 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN c_hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hits IS NOT NULL THEN c_rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hits::DOUBLE, c_rbi::DOUBLE) / (stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN c_hits::DOUBLE END) * stddev_samp(CASE WHEN c_hits IS NOT NULL THEN c_rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_rbi' AS col_a, 'c_hm_run' AS col_b, 11 AS pa, 9 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN c_hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN c_rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hm_run::DOUBLE, c_rbi::DOUBLE) / (stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN c_hm_run::DOUBLE END) * stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN c_rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_rbi' AS col_a, 'c_runs' AS col_b, 11 AS pa, 10 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN c_runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_runs IS NOT NULL THEN c_rbi::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_runs::DOUBLE, c_rbi::DOUBLE) / (stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN c_runs::DOUBLE END) * stddev_samp(CASE WHEN c_runs IS NOT NULL THEN c_rbi::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_rbi' AS col_a, 'c_rbi' AS col_b, 11 AS pa, 11 AS pb, (SELECT CASE WHEN var_samp(c_rbi::DOUBLE) > 0 THEN 1.0 END FROM ps) AS r
UNION ALL SELECT 'c_rbi' AS col_a, 'c_walks' AS col_b, 11 AS pa, 12 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN c_rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_rbi::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN c_rbi::DOUBLE END) * stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_rbi' AS col_a, 'put_outs' AS col_b, 11 AS pa, 13 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_rbi::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_rbi::DOUBLE END) * stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_rbi' AS col_a, 'assists' AS col_b, 11 AS pa, 14 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN c_rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_rbi::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN c_rbi::DOUBLE END) * stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_rbi' AS col_a, 'errors' AS col_b, 11 AS pa, 15 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN c_rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_rbi::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN c_rbi::DOUBLE END) * stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_rbi' AS col_a, 'salary' AS col_b, 11 AS pa, 16 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN c_rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_rbi::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN c_rbi::DOUBLE END) * stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_walks' AS col_a, 'at_bat' AS col_b, 12 AS pa, 0 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_walks' AS col_a, 'hits' AS col_b, 12 AS pa, 1 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_walks' AS col_a, 'hm_run' AS col_b, 12 AS pa, 2 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_walks' AS col_a, 'runs' AS col_b, 12 AS pa, 3 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_walks' AS col_a, 'rbi' AS col_b, 12 AS pa, 4 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_walks' AS col_a, 'walks' AS col_b, 12 AS pa, 5 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN walks IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(walks::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN walks::DOUBLE END) * stddev_samp(CASE WHEN walks IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_walks' AS col_a, 'years' AS col_b, 12 AS pa, 6 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN years::DOUBLE END) > 0 AND stddev_samp(CASE WHEN years IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(years::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN years::DOUBLE END) * stddev_samp(CASE WHEN years IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_walks' AS col_a, 'c_at_bat' AS col_b, 12 AS pa, 7 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN c_at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_at_bat::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN c_at_bat::DOUBLE END) * stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_walks' AS col_a, 'c_hits' AS col_b, 12 AS pa, 8 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN c_hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hits IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hits::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN c_hits::DOUBLE END) * stddev_samp(CASE WHEN c_hits IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_walks' AS col_a, 'c_hm_run' AS col_b, 12 AS pa, 9 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN c_hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hm_run::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN c_hm_run::DOUBLE END) * stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_walks' AS col_a, 'c_runs' AS col_b, 12 AS pa, 10 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN c_runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_runs IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_runs::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN c_runs::DOUBLE END) * stddev_samp(CASE WHEN c_runs IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_walks' AS col_a, 'c_rbi' AS col_b, 12 AS pa, 11 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN c_walks IS NOT NULL THEN c_rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN c_walks::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_rbi::DOUBLE, c_walks::DOUBLE) / (stddev_samp(CASE WHEN c_walks IS NOT NULL THEN c_rbi::DOUBLE END) * stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN c_walks::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_walks' AS col_a, 'c_walks' AS col_b, 12 AS pa, 12 AS pb, (SELECT CASE WHEN var_samp(c_walks::DOUBLE) > 0 THEN 1.0 END FROM ps) AS r
UNION ALL SELECT 'c_walks' AS col_a, 'put_outs' AS col_b, 12 AS pa, 13 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_walks IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_walks::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_walks::DOUBLE END) * stddev_samp(CASE WHEN c_walks IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_walks' AS col_a, 'assists' AS col_b, 12 AS pa, 14 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN c_walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_walks IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_walks::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN c_walks::DOUBLE END) * stddev_samp(CASE WHEN c_walks IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_walks' AS col_a, 'errors' AS col_b, 12 AS pa, 15 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN c_walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_walks IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_walks::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN c_walks::DOUBLE END) * stddev_samp(CASE WHEN c_walks IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'c_walks' AS col_a, 'salary' AS col_b, 12 AS pa, 16 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN c_walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_walks IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_walks::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN c_walks::DOUBLE END) * stddev_samp(CASE WHEN c_walks IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'put_outs' AS col_a, 'at_bat' AS col_b, 13 AS pa, 0 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'put_outs' AS col_a, 'hits' AS col_b, 13 AS pa, 1 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'put_outs' AS col_a, 'hm_run' AS col_b, 13 AS pa, 2 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'put_outs' AS col_a, 'runs' AS col_b, 13 AS pa, 3 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'put_outs' AS col_a, 'rbi' AS col_b, 13 AS pa, 4 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'put_outs' AS col_a, 'walks' AS col_b, 13 AS pa, 5 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN walks IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(walks::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN walks::DOUBLE END) * stddev_samp(CASE WHEN walks IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'put_outs' AS col_a, 'years' AS col_b, 13 AS pa, 6 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN years::DOUBLE END) > 0 AND stddev_samp(CASE WHEN years IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(years::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN years::DOUBLE END) * stddev_samp(CASE WHEN years IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'put_outs' AS col_a, 'c_at_bat' AS col_b, 13 AS pa, 7 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_at_bat::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_at_bat::DOUBLE END) * stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'put_outs' AS col_a, 'c_hits' AS col_b, 13 AS pa, 8 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hits IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hits::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_hits::DOUBLE END) * stddev_samp(CASE WHEN c_hits IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'put_outs' AS col_a, 'c_hm_run' AS col_b, 13 AS pa, 9 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hm_run::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_hm_run::DOUBLE END) * stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'put_outs' AS col_a, 'c_runs' AS col_b, 13 AS pa, 10 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_runs IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_runs::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_runs::DOUBLE END) * stddev_samp(CASE WHEN c_runs IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'put_outs' AS col_a, 'c_rbi' AS col_b, 13 AS pa, 11 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_rbi::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_rbi::DOUBLE END) * stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'put_outs' AS col_a, 'c_walks' AS col_b, 13 AS pa, 12 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_walks IS NOT NULL THEN put_outs::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_walks::DOUBLE, put_outs::DOUBLE) / (stddev_samp(CASE WHEN put_outs IS NOT NULL THEN c_walks::DOUBLE END) * stddev_samp(CASE WHEN c_walks IS NOT NULL THEN put_outs::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'put_outs' AS col_a, 'put_outs' AS col_b, 13 AS pa, 13 AS pb, (SELECT CASE WHEN var_samp(put_outs::DOUBLE) > 0 THEN 1.0 END FROM ps) AS r
UNION ALL SELECT 'put_outs' AS col_a, 'assists' AS col_b, 13 AS pa, 14 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN put_outs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN put_outs IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(put_outs::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN put_outs::DOUBLE END) * stddev_samp(CASE WHEN put_outs IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'put_outs' AS col_a, 'errors' AS col_b, 13 AS pa, 15 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN put_outs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN put_outs IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(put_outs::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN put_outs::DOUBLE END) * stddev_samp(CASE WHEN put_outs IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'put_outs' AS col_a, 'salary' AS col_b, 13 AS pa, 16 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN put_outs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN put_outs IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(put_outs::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN put_outs::DOUBLE END) * stddev_samp(CASE WHEN put_outs IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'assists' AS col_a, 'at_bat' AS col_b, 14 AS pa, 0 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'assists' AS col_a, 'hits' AS col_b, 14 AS pa, 1 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'assists' AS col_a, 'hm_run' AS col_b, 14 AS pa, 2 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'assists' AS col_a, 'runs' AS col_b, 14 AS pa, 3 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'assists' AS col_a, 'rbi' AS col_b, 14 AS pa, 4 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'assists' AS col_a, 'walks' AS col_b, 14 AS pa, 5 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN walks IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(walks::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN walks::DOUBLE END) * stddev_samp(CASE WHEN walks IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'assists' AS col_a, 'years' AS col_b, 14 AS pa, 6 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN years::DOUBLE END) > 0 AND stddev_samp(CASE WHEN years IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(years::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN years::DOUBLE END) * stddev_samp(CASE WHEN years IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'assists' AS col_a, 'c_at_bat' AS col_b, 14 AS pa, 7 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN c_at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_at_bat::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN c_at_bat::DOUBLE END) * stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'assists' AS col_a, 'c_hits' AS col_b, 14 AS pa, 8 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN c_hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hits IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hits::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN c_hits::DOUBLE END) * stddev_samp(CASE WHEN c_hits IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'assists' AS col_a, 'c_hm_run' AS col_b, 14 AS pa, 9 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN c_hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hm_run::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN c_hm_run::DOUBLE END) * stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'assists' AS col_a, 'c_runs' AS col_b, 14 AS pa, 10 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN c_runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_runs IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_runs::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN c_runs::DOUBLE END) * stddev_samp(CASE WHEN c_runs IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'assists' AS col_a, 'c_rbi' AS col_b, 14 AS pa, 11 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN c_rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_rbi::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN c_rbi::DOUBLE END) * stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'assists' AS col_a, 'c_walks' AS col_b, 14 AS pa, 12 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN c_walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_walks IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_walks::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN c_walks::DOUBLE END) * stddev_samp(CASE WHEN c_walks IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'assists' AS col_a, 'put_outs' AS col_b, 14 AS pa, 13 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN assists IS NOT NULL THEN put_outs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN put_outs IS NOT NULL THEN assists::DOUBLE END) > 0
  THEN greatest(least(covar_samp(put_outs::DOUBLE, assists::DOUBLE) / (stddev_samp(CASE WHEN assists IS NOT NULL THEN put_outs::DOUBLE END) * stddev_samp(CASE WHEN put_outs IS NOT NULL THEN assists::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'assists' AS col_a, 'assists' AS col_b, 14 AS pa, 14 AS pb, (SELECT CASE WHEN var_samp(assists::DOUBLE) > 0 THEN 1.0 END FROM ps) AS r
UNION ALL SELECT 'assists' AS col_a, 'errors' AS col_b, 14 AS pa, 15 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN assists::DOUBLE END) > 0 AND stddev_samp(CASE WHEN assists IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(assists::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN assists::DOUBLE END) * stddev_samp(CASE WHEN assists IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'assists' AS col_a, 'salary' AS col_b, 14 AS pa, 16 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN assists::DOUBLE END) > 0 AND stddev_samp(CASE WHEN assists IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(assists::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN assists::DOUBLE END) * stddev_samp(CASE WHEN assists IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'errors' AS col_a, 'at_bat' AS col_b, 15 AS pa, 0 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'errors' AS col_a, 'hits' AS col_b, 15 AS pa, 1 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'errors' AS col_a, 'hm_run' AS col_b, 15 AS pa, 2 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'errors' AS col_a, 'runs' AS col_b, 15 AS pa, 3 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'errors' AS col_a, 'rbi' AS col_b, 15 AS pa, 4 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'errors' AS col_a, 'walks' AS col_b, 15 AS pa, 5 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN walks IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(walks::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN walks::DOUBLE END) * stddev_samp(CASE WHEN walks IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'errors' AS col_a, 'years' AS col_b, 15 AS pa, 6 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN years::DOUBLE END) > 0 AND stddev_samp(CASE WHEN years IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(years::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN years::DOUBLE END) * stddev_samp(CASE WHEN years IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'errors' AS col_a, 'c_at_bat' AS col_b, 15 AS pa, 7 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN c_at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_at_bat::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN c_at_bat::DOUBLE END) * stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'errors' AS col_a, 'c_hits' AS col_b, 15 AS pa, 8 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN c_hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hits IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hits::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN c_hits::DOUBLE END) * stddev_samp(CASE WHEN c_hits IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'errors' AS col_a, 'c_hm_run' AS col_b, 15 AS pa, 9 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN c_hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hm_run::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN c_hm_run::DOUBLE END) * stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'errors' AS col_a, 'c_runs' AS col_b, 15 AS pa, 10 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN c_runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_runs IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_runs::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN c_runs::DOUBLE END) * stddev_samp(CASE WHEN c_runs IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'errors' AS col_a, 'c_rbi' AS col_b, 15 AS pa, 11 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN c_rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_rbi::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN c_rbi::DOUBLE END) * stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'errors' AS col_a, 'c_walks' AS col_b, 15 AS pa, 12 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN c_walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_walks IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_walks::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN c_walks::DOUBLE END) * stddev_samp(CASE WHEN c_walks IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'errors' AS col_a, 'put_outs' AS col_b, 15 AS pa, 13 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN put_outs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN put_outs IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(put_outs::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN put_outs::DOUBLE END) * stddev_samp(CASE WHEN put_outs IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'errors' AS col_a, 'assists' AS col_b, 15 AS pa, 14 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN errors IS NOT NULL THEN assists::DOUBLE END) > 0 AND stddev_samp(CASE WHEN assists IS NOT NULL THEN errors::DOUBLE END) > 0
  THEN greatest(least(covar_samp(assists::DOUBLE, errors::DOUBLE) / (stddev_samp(CASE WHEN errors IS NOT NULL THEN assists::DOUBLE END) * stddev_samp(CASE WHEN assists IS NOT NULL THEN errors::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'errors' AS col_a, 'errors' AS col_b, 15 AS pa, 15 AS pb, (SELECT CASE WHEN var_samp(errors::DOUBLE) > 0 THEN 1.0 END FROM ps) AS r
UNION ALL SELECT 'errors' AS col_a, 'salary' AS col_b, 15 AS pa, 16 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN errors::DOUBLE END) > 0 AND stddev_samp(CASE WHEN errors IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(errors::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN errors::DOUBLE END) * stddev_samp(CASE WHEN errors IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'salary' AS col_a, 'at_bat' AS col_b, 16 AS pa, 0 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN at_bat IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(at_bat::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN at_bat::DOUBLE END) * stddev_samp(CASE WHEN at_bat IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'salary' AS col_a, 'hits' AS col_b, 16 AS pa, 1 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hits IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hits::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN hits::DOUBLE END) * stddev_samp(CASE WHEN hits IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'salary' AS col_a, 'hm_run' AS col_b, 16 AS pa, 2 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN hm_run IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(hm_run::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN hm_run::DOUBLE END) * stddev_samp(CASE WHEN hm_run IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'salary' AS col_a, 'runs' AS col_b, 16 AS pa, 3 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN runs IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(runs::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN runs::DOUBLE END) * stddev_samp(CASE WHEN runs IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'salary' AS col_a, 'rbi' AS col_b, 16 AS pa, 4 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN rbi IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(rbi::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN rbi::DOUBLE END) * stddev_samp(CASE WHEN rbi IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'salary' AS col_a, 'walks' AS col_b, 16 AS pa, 5 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN walks IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(walks::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN walks::DOUBLE END) * stddev_samp(CASE WHEN walks IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'salary' AS col_a, 'years' AS col_b, 16 AS pa, 6 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN years::DOUBLE END) > 0 AND stddev_samp(CASE WHEN years IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(years::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN years::DOUBLE END) * stddev_samp(CASE WHEN years IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'salary' AS col_a, 'c_at_bat' AS col_b, 16 AS pa, 7 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN c_at_bat::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_at_bat::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN c_at_bat::DOUBLE END) * stddev_samp(CASE WHEN c_at_bat IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'salary' AS col_a, 'c_hits' AS col_b, 16 AS pa, 8 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN c_hits::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hits IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hits::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN c_hits::DOUBLE END) * stddev_samp(CASE WHEN c_hits IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'salary' AS col_a, 'c_hm_run' AS col_b, 16 AS pa, 9 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN c_hm_run::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_hm_run::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN c_hm_run::DOUBLE END) * stddev_samp(CASE WHEN c_hm_run IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'salary' AS col_a, 'c_runs' AS col_b, 16 AS pa, 10 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN c_runs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_runs IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_runs::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN c_runs::DOUBLE END) * stddev_samp(CASE WHEN c_runs IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'salary' AS col_a, 'c_rbi' AS col_b, 16 AS pa, 11 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN c_rbi::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_rbi::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN c_rbi::DOUBLE END) * stddev_samp(CASE WHEN c_rbi IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'salary' AS col_a, 'c_walks' AS col_b, 16 AS pa, 12 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN c_walks::DOUBLE END) > 0 AND stddev_samp(CASE WHEN c_walks IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(c_walks::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN c_walks::DOUBLE END) * stddev_samp(CASE WHEN c_walks IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'salary' AS col_a, 'put_outs' AS col_b, 16 AS pa, 13 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN put_outs::DOUBLE END) > 0 AND stddev_samp(CASE WHEN put_outs IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(put_outs::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN put_outs::DOUBLE END) * stddev_samp(CASE WHEN put_outs IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'salary' AS col_a, 'assists' AS col_b, 16 AS pa, 14 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN assists::DOUBLE END) > 0 AND stddev_samp(CASE WHEN assists IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(assists::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN assists::DOUBLE END) * stddev_samp(CASE WHEN assists IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'salary' AS col_a, 'errors' AS col_b, 16 AS pa, 15 AS pb, (SELECT CASE WHEN stddev_samp(CASE WHEN salary IS NOT NULL THEN errors::DOUBLE END) > 0 AND stddev_samp(CASE WHEN errors IS NOT NULL THEN salary::DOUBLE END) > 0
  THEN greatest(least(covar_samp(errors::DOUBLE, salary::DOUBLE) / (stddev_samp(CASE WHEN salary IS NOT NULL THEN errors::DOUBLE END) * stddev_samp(CASE WHEN errors IS NOT NULL THEN salary::DOUBLE END)), 1.0), -1.0) END FROM ps) AS r
UNION ALL SELECT 'salary' AS col_a, 'salary' AS col_b, 16 AS pa, 16 AS pb, (SELECT CASE WHEN var_samp(salary::DOUBLE) > 0 THEN 1.0 END FROM ps) AS r)
SELECT col_a, col_b, r FROM m
