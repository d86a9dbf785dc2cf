-- Mean of each away team's statistics over its previous 3, 5 and 10 away
-- matches by (date, match_id), current rows only; undated or teamless rows get NULL.
WITH cur AS (SELECT * FROM match_results
             QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1),
dated AS (SELECT c.*, p.Date AS d,
                 regexp_replace(c.AwayTeam, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS team
          FROM cur c JOIN ({day_first_dates}) p
            ON p.match_id = c.match_id AND p.Date_raw IS NOT DISTINCT FROM c.Date),
flagged AS (SELECT DISTINCT *, d IS NOT NULL AND team IS NOT NULL AS ok FROM dated)
SELECT match_id,
       CASE WHEN ok THEN AVG(CAST("FTAG" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS away_goals_for_roll3,
       CASE WHEN ok THEN AVG(CAST("FTHG" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS away_goals_against_roll3,
       CASE WHEN ok THEN AVG(CAST("AS" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS away_shots_for_roll3,
       CASE WHEN ok THEN AVG(CAST("HS" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS away_shots_against_roll3,
       CASE WHEN ok THEN AVG(CAST("AST" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS away_sot_for_roll3,
       CASE WHEN ok THEN AVG(CAST("HST" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS away_sot_against_roll3,
       CASE WHEN ok THEN AVG(CAST("AF" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS away_fouls_for_roll3,
       CASE WHEN ok THEN AVG(CAST("HF" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS away_fouls_against_roll3,
       CASE WHEN ok THEN AVG(CAST("AC" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS away_corners_for_roll3,
       CASE WHEN ok THEN AVG(CAST("HC" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS away_corners_against_roll3,
       CASE WHEN ok THEN AVG(CAST("AY" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS away_yellows_for_roll3,
       CASE WHEN ok THEN AVG(CAST("HY" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS away_yellows_against_roll3,
       CASE WHEN ok THEN AVG(CAST("AR" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS away_reds_for_roll3,
       CASE WHEN ok THEN AVG(CAST("HR" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS away_reds_against_roll3,
       CASE WHEN ok THEN AVG(CAST("FTAG" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS away_goals_for_roll5,
       CASE WHEN ok THEN AVG(CAST("FTHG" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS away_goals_against_roll5,
       CASE WHEN ok THEN AVG(CAST("AS" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS away_shots_for_roll5,
       CASE WHEN ok THEN AVG(CAST("HS" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS away_shots_against_roll5,
       CASE WHEN ok THEN AVG(CAST("AST" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS away_sot_for_roll5,
       CASE WHEN ok THEN AVG(CAST("HST" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS away_sot_against_roll5,
       CASE WHEN ok THEN AVG(CAST("AF" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS away_fouls_for_roll5,
       CASE WHEN ok THEN AVG(CAST("HF" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS away_fouls_against_roll5,
       CASE WHEN ok THEN AVG(CAST("AC" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS away_corners_for_roll5,
       CASE WHEN ok THEN AVG(CAST("HC" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS away_corners_against_roll5,
       CASE WHEN ok THEN AVG(CAST("AY" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS away_yellows_for_roll5,
       CASE WHEN ok THEN AVG(CAST("HY" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS away_yellows_against_roll5,
       CASE WHEN ok THEN AVG(CAST("AR" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS away_reds_for_roll5,
       CASE WHEN ok THEN AVG(CAST("HR" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS away_reds_against_roll5,
       CASE WHEN ok THEN AVG(CAST("FTAG" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS away_goals_for_roll10,
       CASE WHEN ok THEN AVG(CAST("FTHG" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS away_goals_against_roll10,
       CASE WHEN ok THEN AVG(CAST("AS" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS away_shots_for_roll10,
       CASE WHEN ok THEN AVG(CAST("HS" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS away_shots_against_roll10,
       CASE WHEN ok THEN AVG(CAST("AST" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS away_sot_for_roll10,
       CASE WHEN ok THEN AVG(CAST("HST" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS away_sot_against_roll10,
       CASE WHEN ok THEN AVG(CAST("AF" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS away_fouls_for_roll10,
       CASE WHEN ok THEN AVG(CAST("HF" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS away_fouls_against_roll10,
       CASE WHEN ok THEN AVG(CAST("AC" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS away_corners_for_roll10,
       CASE WHEN ok THEN AVG(CAST("HC" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS away_corners_against_roll10,
       CASE WHEN ok THEN AVG(CAST("AY" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS away_yellows_for_roll10,
       CASE WHEN ok THEN AVG(CAST("HY" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS away_yellows_against_roll10,
       CASE WHEN ok THEN AVG(CAST("AR" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS away_reds_for_roll10,
       CASE WHEN ok THEN AVG(CAST("HR" AS DOUBLE)) OVER (PARTITION BY team, ok ORDER BY d, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS away_reds_against_roll10
FROM flagged
