-- Dated current matches, held out when in the latest of more than one season.
WITH s AS (SELECT * FROM ({current_seasons}) WHERE Date IS NOT NULL),
k AS (SELECT count(DISTINCT Season) AS n_seasons, max(Season) AS latest FROM s)
SELECT s.match_id, s.Season, k.n_seasons > 1 AND s.Season = k.latest AS is_holdout
FROM s, k
