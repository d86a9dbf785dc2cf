-- Each book's last pre-kick-off home, draw and away price per match, with its code.
WITH q AS (SELECT DISTINCT quote_id, match_id, book_id, upper(trim(selection)) AS sel, price,
                  timezone('UTC', quoted_at) AS qat
           FROM price_quotes WHERE market = '1X2'),
pre AS (SELECT q.* FROM q JOIN ({kickoff_instants}) k ON k.match_id = q.match_id
        WHERE q.qat < k.kickoff),
c AS (SELECT match_id, book_id,
             arg_max_null(price, (qat, quote_id)) FILTER (WHERE sel = 'H') AS close_H,
             arg_max_null(price, (qat, quote_id)) FILTER (WHERE sel = 'D') AS close_D,
             arg_max_null(price, (qat, quote_id)) FILTER (WHERE sel = 'A') AS close_A
      FROM pre GROUP BY match_id, book_id)
SELECT c.match_id, c.book_id, b.code, c.close_H, c.close_D, c.close_A
FROM c LEFT JOIN bookmakers b ON b.book_id = c.book_id
