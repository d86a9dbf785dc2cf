-- Quote rows, distinct matches and NULL prices per bookmaker, market and UTC day.
WITH q AS (SELECT DISTINCT * FROM price_quotes)
SELECT book_id, market, CAST(timezone('UTC', quoted_at) AS DATE) AS day,
       COUNT(*) AS n_quotes, COUNT(DISTINCT match_id) AS n_matches,
       COUNT(*) - COUNT(price) AS n_null_price
FROM q GROUP BY ALL
