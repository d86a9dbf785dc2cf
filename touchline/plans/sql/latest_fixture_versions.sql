-- Latest published version of each fixture, date parsed and team names trimmed.
WITH f AS (SELECT * FROM upcoming_matches
           QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY published_at DESC) = 1)
SELECT match_id, Div, CAST(try_strptime(trim(Date), '%d/%m/%Y') AS DATE) AS Date, Time,
       regexp_replace(HomeTeam, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS HomeTeam,
       regexp_replace(AwayTeam, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS AwayTeam,
       B365H, B365D, B365A, BWH, BWD, BWA, AvgH, AvgD, AvgA, published_at
FROM f
