-- Records by salary ascending, missing last, ties by record id, numbered from zero.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons), recs AS (SELECT DISTINCT * FROM ps)
SELECT record_id, salary, (row_number() OVER (ORDER BY salary ASC NULLS LAST, record_id) - 1)::BIGINT AS idx FROM recs
