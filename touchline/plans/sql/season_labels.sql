-- Parsed date and season label of each current match.
SELECT match_id, Date, Season FROM ({current_seasons})
