-- Per current match: date, teams, result, market forecast, BW implied
-- probabilities, expected values at the BW price and value flags.
WITH cur AS (SELECT * FROM match_results
             QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1)
SELECT c.match_id, s.Date,
       regexp_replace(c.HomeTeam, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS HomeTeam,
       regexp_replace(c.AwayTeam, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS AwayTeam,
       c.FTR, e.p_H, e.p_D, e.p_A, b.imp_H, b.imp_D, b.imp_A, e.EV_H, e.EV_D, e.EV_A,
       coalesce(e.EV_H > 0, false) AS Value_H, coalesce(e.EV_D > 0, false) AS Value_D,
       coalesce(e.EV_A > 0, false) AS Value_A
FROM cur c
JOIN ({current_seasons}) s ON s.match_id = c.match_id
JOIN ({market_expected_values}) e ON e.match_id = c.match_id
JOIN ({bw_implied_probabilities}) b ON b.match_id = c.match_id
