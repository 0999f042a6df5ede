-- Career hits in five right-closed quantile bins with codes and labels.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons), recs AS (SELECT DISTINCT * FROM ps),
e AS (SELECT quantile_cont(c_hits::DOUBLE, 0.2) AS e1, quantile_cont(c_hits::DOUBLE, 0.4) AS e2, quantile_cont(c_hits::DOUBLE, 0.6) AS e3, quantile_cont(c_hits::DOUBLE, 0.8) AS e4 FROM recs),
b AS (SELECT record_id, CASE WHEN c_hits IS NOT NULL THEN ((c_hits > e1)::INTEGER + (c_hits > e2)::INTEGER + (c_hits > e3)::INTEGER + (c_hits > e4)::INTEGER) END AS code FROM recs, e)
SELECT record_id, code::INTEGER AS code, ['poor', 'fair', 'average', 'good', 'excellent'][code + 1] AS label FROM b
