-- Counts of ln(1 + salary) in 50 equal-width bins over their range.
WITH ps AS (SELECT * REPLACE (CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary) FROM player_seasons),
v AS (SELECT ln(1 + salary) AS x FROM ps WHERE salary > -1),
mm AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM mm WHERE lo0 IS NOT NULL),
wd AS (SELECT lo, (hi - lo) / 50 AS width FROM r),
c AS (SELECT least(CAST(floor((x - lo) / width) AS INTEGER) + 1, 50) AS bin, count(*) AS cnt FROM v, wd GROUP BY 1),
b AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 51) t(i))
SELECT b.bin, wd.lo + (b.bin - 1) * wd.width AS low, wd.lo + b.bin * wd.width AS high, coalesce(c.cnt, 0)::BIGINT AS count
FROM b CROSS JOIN wd LEFT JOIN c ON c.bin = b.bin
