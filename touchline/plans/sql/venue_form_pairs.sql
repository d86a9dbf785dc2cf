-- Home team's home form next to the away team's away form, window 3, per current match.
SELECT h.match_id,
       h.home_goals_for_roll3, h.home_goals_against_roll3, h.home_shots_for_roll3,
       h.home_shots_against_roll3, h.home_sot_for_roll3, h.home_sot_against_roll3,
       h.home_fouls_for_roll3, h.home_fouls_against_roll3, h.home_corners_for_roll3,
       h.home_corners_against_roll3, h.home_yellows_for_roll3, h.home_yellows_against_roll3,
       h.home_reds_for_roll3, h.home_reds_against_roll3,
       a.away_goals_for_roll3, a.away_goals_against_roll3, a.away_shots_for_roll3,
       a.away_shots_against_roll3, a.away_sot_for_roll3, a.away_sot_against_roll3,
       a.away_fouls_for_roll3, a.away_fouls_against_roll3, a.away_corners_for_roll3,
       a.away_corners_against_roll3, a.away_yellows_for_roll3, a.away_yellows_against_roll3,
       a.away_reds_for_roll3, a.away_reds_against_roll3
FROM ({home_team_form}) h JOIN ({away_team_form}) a ON a.match_id = h.match_id
