-- The fourteen match statistics as for and against from each side's point of view.
WITH cur AS (SELECT * FROM match_results
             QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1)
SELECT match_id,
       "FTHG" AS home_goals_for,
       "FTAG" AS home_goals_against,
       "FTAG" AS away_goals_for,
       "FTHG" AS away_goals_against,
       "HS" AS home_shots_for,
       "AS" AS home_shots_against,
       "AS" AS away_shots_for,
       "HS" AS away_shots_against,
       "HST" AS home_sot_for,
       "AST" AS home_sot_against,
       "AST" AS away_sot_for,
       "HST" AS away_sot_against,
       "HF" AS home_fouls_for,
       "AF" AS home_fouls_against,
       "AF" AS away_fouls_for,
       "HF" AS away_fouls_against,
       "HC" AS home_corners_for,
       "AC" AS home_corners_against,
       "AC" AS away_corners_for,
       "HC" AS away_corners_against,
       "HY" AS home_yellows_for,
       "AY" AS home_yellows_against,
       "AY" AS away_yellows_for,
       "HY" AS away_yellows_against,
       "HR" AS home_reds_for,
       "AR" AS home_reds_against,
       "AR" AS away_reds_for,
       "HR" AS away_reds_against
FROM cur
