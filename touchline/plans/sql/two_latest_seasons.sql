-- The two greatest season labels among current matches, rank 1 the latest.
SELECT Season, CAST(row_number() OVER (ORDER BY Season DESC) AS INTEGER) AS rank
FROM (SELECT DISTINCT Season FROM ({current_seasons}) WHERE Season IS NOT NULL)
QUALIFY rank <= 2
