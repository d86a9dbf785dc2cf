-- 0-based position of each dated current match by (Date, match_id).
SELECT match_id, Date, row_number() OVER (ORDER BY Date, match_id) - 1 AS pos
FROM ({current_seasons}) WHERE Date IS NOT NULL
