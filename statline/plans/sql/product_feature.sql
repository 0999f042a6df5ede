-- Exact product of home runs, walks, career home runs and put-outs per record.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons), recs AS (SELECT DISTINCT * FROM ps)
SELECT record_id, (hm_run::HUGEINT * walks * c_hm_run * put_outs)::BIGINT AS power_product FROM recs
