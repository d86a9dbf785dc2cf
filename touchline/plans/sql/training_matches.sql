-- Dated, labelled current matches outside the latest season.
WITH s AS ({current_seasons}),
l AS ({result_labels})
SELECT s.match_id, s.Date, s.Season, l.label
FROM s JOIN l ON l.match_id = s.match_id
WHERE s.Date IS NOT NULL AND l.label IS NOT NULL
  AND s.Season <> (SELECT max(Season) FROM s WHERE Date IS NOT NULL)
