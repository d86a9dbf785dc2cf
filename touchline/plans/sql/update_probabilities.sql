-- Margin-free probabilities and overround of every home-draw-away price update.
WITH q AS (SELECT DISTINCT * FROM price_quotes WHERE market = '1X2'),
u AS (SELECT match_id, book_id, quoted_at,
             arg_max_null(price, quote_id) FILTER (WHERE upper(trim(selection)) = 'H') AS ph,
             arg_max_null(price, quote_id) FILTER (WHERE upper(trim(selection)) = 'D') AS pd,
             arg_max_null(price, quote_id) FILTER (WHERE upper(trim(selection)) = 'A') AS pa
      FROM q GROUP BY ALL),
i AS (SELECT match_id, book_id, quoted_at,
             CASE WHEN ph <> 0 THEN 1 / ph END AS ih,
             CASE WHEN pd <> 0 THEN 1 / pd END AS id,
             CASE WHEN pa <> 0 THEN 1 / pa END AS ia
      FROM u),
s AS (SELECT *, coalesce(ih, 0) + coalesce(id, 0) + coalesce(ia, 0) AS total FROM i)
SELECT match_id, book_id, quoted_at,
       CASE WHEN total <> 0 THEN ih / total END AS imp_H,
       CASE WHEN total <> 0 THEN id / total END AS imp_D,
       CASE WHEN total <> 0 THEN ia / total END AS imp_A,
       ih + id + ia - 1 AS overround
FROM s
