-- Seasons present among current results, with their match counts.
SELECT Season, COUNT(*) AS n_matches FROM ({current_seasons})
WHERE Season IS NOT NULL GROUP BY Season
