-- Typed season stat rows of the accepted roster lines.
WITH d AS (SELECT DISTINCT * FROM roster_lines),
t0 AS (SELECT *, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS t1 FROM d),
t AS (SELECT *, CASE WHEN line_no = 1 AND prefix(t1, chr(65279)) THEN t1[2:] ELSE t1 END AS txt FROM t0),
h AS (SELECT *, (line_no = 1 AND lower(trim(txt, ' ')) = 'player_id,season,team,at_bat,hits,hm_run,runs,rbi,walks,years,c_at_bat,c_hits,c_hm_run,c_runs,c_rbi,c_walks,league,division,put_outs,assists,errors,salary,new_league') AS is_header FROM t),
fh AS (SELECT file_name, bool_or(is_header) AS has_header FROM h GROUP BY file_name),
p AS (SELECT h.*, fh.has_header, string_split(txt, ',') AS f FROM h JOIN fh USING (file_name)),
c AS (SELECT *, CASE
    WHEN NOT has_header THEN 'no_header'
    WHEN is_header THEN NULL
    WHEN trim(txt, ' ') = '' OR prefix(trim(txt, ' '), '#') THEN 'junk'
    WHEN len(f) <> 23 THEN 'field_count'
    WHEN NOT (((trim(f[1]) = 'NA' OR trim(f[1]) = '') OR (regexp_full_match(trim(f[1]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL)) AND ((trim(f[2]) = 'NA' OR trim(f[2]) = '') OR (regexp_full_match(trim(f[2]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[2]) AS INTEGER) IS NOT NULL)) AND ((trim(f[4]) = 'NA' OR trim(f[4]) = '') OR (regexp_full_match(trim(f[4]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[4]) AS BIGINT) IS NOT NULL)) AND ((trim(f[5]) = 'NA' OR trim(f[5]) = '') OR (regexp_full_match(trim(f[5]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[5]) AS BIGINT) IS NOT NULL)) AND ((trim(f[6]) = 'NA' OR trim(f[6]) = '') OR (regexp_full_match(trim(f[6]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[6]) AS BIGINT) IS NOT NULL)) AND ((trim(f[7]) = 'NA' OR trim(f[7]) = '') OR (regexp_full_match(trim(f[7]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[7]) AS BIGINT) IS NOT NULL)) AND ((trim(f[8]) = 'NA' OR trim(f[8]) = '') OR (regexp_full_match(trim(f[8]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[8]) AS BIGINT) IS NOT NULL)) AND ((trim(f[9]) = 'NA' OR trim(f[9]) = '') OR (regexp_full_match(trim(f[9]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[9]) AS BIGINT) IS NOT NULL)) AND ((trim(f[10]) = 'NA' OR trim(f[10]) = '') OR (regexp_full_match(trim(f[10]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[10]) AS BIGINT) IS NOT NULL)) AND ((trim(f[11]) = 'NA' OR trim(f[11]) = '') OR (regexp_full_match(trim(f[11]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[11]) AS BIGINT) IS NOT NULL)) AND ((trim(f[12]) = 'NA' OR trim(f[12]) = '') OR (regexp_full_match(trim(f[12]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[12]) AS BIGINT) IS NOT NULL)) AND ((trim(f[13]) = 'NA' OR trim(f[13]) = '') OR (regexp_full_match(trim(f[13]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[13]) AS BIGINT) IS NOT NULL)) AND ((trim(f[14]) = 'NA' OR trim(f[14]) = '') OR (regexp_full_match(trim(f[14]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[14]) AS BIGINT) IS NOT NULL)) AND ((trim(f[15]) = 'NA' OR trim(f[15]) = '') OR (regexp_full_match(trim(f[15]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[15]) AS BIGINT) IS NOT NULL)) AND ((trim(f[16]) = 'NA' OR trim(f[16]) = '') OR (regexp_full_match(trim(f[16]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[16]) AS BIGINT) IS NOT NULL)) AND ((trim(f[19]) = 'NA' OR trim(f[19]) = '') OR (regexp_full_match(trim(f[19]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[19]) AS BIGINT) IS NOT NULL)) AND ((trim(f[20]) = 'NA' OR trim(f[20]) = '') OR (regexp_full_match(trim(f[20]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[20]) AS BIGINT) IS NOT NULL)) AND ((trim(f[21]) = 'NA' OR trim(f[21]) = '') OR (regexp_full_match(trim(f[21]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[21]) AS BIGINT) IS NOT NULL)) AND ((trim(f[22]) = 'NA' OR trim(f[22]) = '' OR trim(f[22]) = 'NaN') OR (regexp_full_match(trim(f[22]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(trim(f[22]) AS DOUBLE) IS NOT NULL))) THEN 'bad_value'
  END AS reason FROM p),
acc AS (SELECT file_name, line_no, CASE WHEN (trim(f[1]) = 'NA' OR trim(f[1]) = '') THEN NULL ELSE TRY_CAST(trim(f[1]) AS BIGINT) END AS player_id, CASE WHEN (trim(f[2]) = 'NA' OR trim(f[2]) = '') THEN NULL ELSE TRY_CAST(trim(f[2]) AS INTEGER) END AS season, CASE WHEN (trim(f[3]) = 'NA' OR trim(f[3]) = '') THEN NULL ELSE trim(f[3]) END AS team_code, CASE WHEN (trim(f[4]) = 'NA' OR trim(f[4]) = '') THEN NULL ELSE TRY_CAST(trim(f[4]) AS BIGINT) END AS at_bat, CASE WHEN (trim(f[5]) = 'NA' OR trim(f[5]) = '') THEN NULL ELSE TRY_CAST(trim(f[5]) AS BIGINT) END AS hits, CASE WHEN (trim(f[6]) = 'NA' OR trim(f[6]) = '') THEN NULL ELSE TRY_CAST(trim(f[6]) AS BIGINT) END AS hm_run, CASE WHEN (trim(f[7]) = 'NA' OR trim(f[7]) = '') THEN NULL ELSE TRY_CAST(trim(f[7]) AS BIGINT) END AS runs, CASE WHEN (trim(f[8]) = 'NA' OR trim(f[8]) = '') THEN NULL ELSE TRY_CAST(trim(f[8]) AS BIGINT) END AS rbi, CASE WHEN (trim(f[9]) = 'NA' OR trim(f[9]) = '') THEN NULL ELSE TRY_CAST(trim(f[9]) AS BIGINT) END AS walks, CASE WHEN (trim(f[10]) = 'NA' OR trim(f[10]) = '') THEN NULL ELSE TRY_CAST(trim(f[10]) AS BIGINT) END AS years, CASE WHEN (trim(f[11]) = 'NA' OR trim(f[11]) = '') THEN NULL ELSE TRY_CAST(trim(f[11]) AS BIGINT) END AS c_at_bat, CASE WHEN (trim(f[12]) = 'NA' OR trim(f[12]) = '') THEN NULL ELSE TRY_CAST(trim(f[12]) AS BIGINT) END AS c_hits, CASE WHEN (trim(f[13]) = 'NA' OR trim(f[13]) = '') THEN NULL ELSE TRY_CAST(trim(f[13]) AS BIGINT) END AS c_hm_run, CASE WHEN (trim(f[14]) = 'NA' OR trim(f[14]) = '') THEN NULL ELSE TRY_CAST(trim(f[14]) AS BIGINT) END AS c_runs, CASE WHEN (trim(f[15]) = 'NA' OR trim(f[15]) = '') THEN NULL ELSE TRY_CAST(trim(f[15]) AS BIGINT) END AS c_rbi, CASE WHEN (trim(f[16]) = 'NA' OR trim(f[16]) = '') THEN NULL ELSE TRY_CAST(trim(f[16]) AS BIGINT) END AS c_walks, CASE WHEN (trim(f[17]) = 'NA' OR trim(f[17]) = '') THEN NULL ELSE trim(f[17]) END AS league, CASE WHEN (trim(f[18]) = 'NA' OR trim(f[18]) = '') THEN NULL ELSE trim(f[18]) END AS division, CASE WHEN (trim(f[19]) = 'NA' OR trim(f[19]) = '') THEN NULL ELSE TRY_CAST(trim(f[19]) AS BIGINT) END AS put_outs, CASE WHEN (trim(f[20]) = 'NA' OR trim(f[20]) = '') THEN NULL ELSE TRY_CAST(trim(f[20]) AS BIGINT) END AS assists, CASE WHEN (trim(f[21]) = 'NA' OR trim(f[21]) = '') THEN NULL ELSE TRY_CAST(trim(f[21]) AS BIGINT) END AS errors, CASE WHEN (trim(f[22]) = 'NA' OR trim(f[22]) = '' OR trim(f[22]) = 'NaN') THEN NULL ELSE TRY_CAST(trim(f[22]) AS DOUBLE) END AS salary, CASE WHEN (trim(f[23]) = 'NA' OR trim(f[23]) = '') THEN NULL ELSE trim(f[23]) END AS new_league FROM c WHERE reason IS NULL AND NOT is_header)
SELECT file_name, line_no, player_id, season, team_code, at_bat, hits, hm_run, runs, rbi, walks, years, c_at_bat, c_hits, c_hm_run, c_runs, c_rbi, c_walks, league, division, put_outs, assists, errors, salary, new_league FROM acc
