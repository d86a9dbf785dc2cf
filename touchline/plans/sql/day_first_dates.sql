-- Day-first match dates of every results row: d/m/yyyy, d/m/yy (69-99 are
-- 19xx, 00-68 are 20xx) or yyyy-mm-dd after trimming outer white space.
WITH t AS (
  SELECT match_id, Date AS Date_raw,
         regexp_replace(Date, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s
  FROM match_results)
SELECT match_id, Date_raw,
       CAST(CASE
         WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(s, '%d/%m/%Y')
         WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(s, '%d/%m/%y')
         WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d')
       END AS DATE) AS Date
FROM t
