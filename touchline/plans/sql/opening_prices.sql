-- Each book's first pre-kick-off home, draw and away price per match.
WITH q AS (SELECT DISTINCT quote_id, match_id, book_id, upper(trim(selection)) AS sel, price,
                  timezone('UTC', quoted_at) AS qat
           FROM price_quotes WHERE market = '1X2'),
pre AS (SELECT q.* FROM q JOIN ({kickoff_instants}) k ON k.match_id = q.match_id
        WHERE q.qat < k.kickoff)
SELECT match_id, book_id, min(qat) AS opened_at,
       arg_min_null(price, (qat, quote_id)) FILTER (WHERE sel = 'H') AS open_H,
       arg_min_null(price, (qat, quote_id)) FILTER (WHERE sel = 'D') AS open_D,
       arg_min_null(price, (qat, quote_id)) FILTER (WHERE sel = 'A') AS open_A
FROM pre GROUP BY match_id, book_id
