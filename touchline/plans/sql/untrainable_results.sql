-- Current results that cannot serve as training rows, with every reason in order.
WITH cur AS (SELECT * FROM match_results
             QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1),
dates AS (SELECT DISTINCT match_id, Date_raw, Date FROM ({day_first_dates})),
t AS (SELECT c.*, d.Date AS d,
             regexp_replace(c.HomeTeam, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS home,
             regexp_replace(c.AwayTeam, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS away
      FROM cur c JOIN dates d ON d.match_id = c.match_id AND d.Date_raw IS NOT DISTINCT FROM c.Date),
r AS (SELECT match_id,
             list_filter([CASE WHEN d IS NULL THEN 'date' END,
                          CASE WHEN home IS NULL OR home = '' THEN 'home_team' END,
                          CASE WHEN away IS NULL OR away = '' THEN 'away_team' END,
                          CASE WHEN FTR IS NULL OR FTR NOT IN ('H', 'D', 'A') THEN 'result' END,
                          CASE WHEN FTHG IS NULL OR FTAG IS NULL THEN 'goals' END],
                         lambda x: x IS NOT NULL) AS reasons
      FROM t)
SELECT match_id, reasons FROM r WHERE len(reasons) > 0
