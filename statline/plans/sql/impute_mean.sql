-- Stat columns with missing values filled by the column mean over records.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons), recs AS (SELECT DISTINCT * FROM ps)
SELECT record_id, coalesce(at_bat::DOUBLE, (SELECT avg(at_bat::DOUBLE) FROM recs)) AS at_bat, coalesce(hits::DOUBLE, (SELECT avg(hits::DOUBLE) FROM recs)) AS hits, coalesce(hm_run::DOUBLE, (SELECT avg(hm_run::DOUBLE) FROM recs)) AS hm_run, coalesce(runs::DOUBLE, (SELECT avg(runs::DOUBLE) FROM recs)) AS runs, coalesce(rbi::DOUBLE, (SELECT avg(rbi::DOUBLE) FROM recs)) AS rbi, coalesce(walks::DOUBLE, (SELECT avg(walks::DOUBLE) FROM recs)) AS walks, coalesce(years::DOUBLE, (SELECT avg(years::DOUBLE) FROM recs)) AS years, coalesce(c_at_bat::DOUBLE, (SELECT avg(c_at_bat::DOUBLE) FROM recs)) AS c_at_bat, coalesce(c_hits::DOUBLE, (SELECT avg(c_hits::DOUBLE) FROM recs)) AS c_hits, coalesce(c_hm_run::DOUBLE, (SELECT avg(c_hm_run::DOUBLE) FROM recs)) AS c_hm_run, coalesce(c_runs::DOUBLE, (SELECT avg(c_runs::DOUBLE) FROM recs)) AS c_runs, coalesce(c_rbi::DOUBLE, (SELECT avg(c_rbi::DOUBLE) FROM recs)) AS c_rbi, coalesce(c_walks::DOUBLE, (SELECT avg(c_walks::DOUBLE) FROM recs)) AS c_walks, coalesce(put_outs::DOUBLE, (SELECT avg(put_outs::DOUBLE) FROM recs)) AS put_outs, coalesce(assists::DOUBLE, (SELECT avg(assists::DOUBLE) FROM recs)) AS assists, coalesce(errors::DOUBLE, (SELECT avg(errors::DOUBLE) FROM recs)) AS errors, coalesce(salary::DOUBLE, (SELECT avg(salary::DOUBLE) FROM recs)) AS salary FROM recs
