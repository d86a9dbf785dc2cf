-- Per bookmaker: complete home-draw-away updates and their mean and largest margin.
WITH q AS (SELECT DISTINCT * FROM price_quotes),
u AS (
  SELECT match_id, book_id, quoted_at,
         arg_max_null(price, quote_id) FILTER (WHERE upper(trim(selection)) = 'H') AS ph,
         arg_max_null(price, quote_id) FILTER (WHERE upper(trim(selection)) = 'D') AS pd,
         arg_max_null(price, quote_id) FILTER (WHERE upper(trim(selection)) = 'A') AS pa
  FROM q WHERE market = '1X2' GROUP BY ALL),
c AS (SELECT book_id, 1 / ph + 1 / pd + 1 / pa - 1 AS overround
      FROM u WHERE ph > 1 AND pd > 1 AND pa > 1)
SELECT b.book_id, b.code, b.kind, COUNT(c.overround) AS n_updates,
       AVG(c.overround) AS mean_overround, MAX(c.overround) AS max_overround
FROM bookmakers b LEFT JOIN c ON b.book_id = c.book_id
GROUP BY b.book_id, b.code, b.kind
