-- Per bookmaker: quote rows set before kick-off and at or after it.
WITH q AS (SELECT DISTINCT quote_id, match_id, book_id, timezone('UTC', quoted_at) AS qat
           FROM price_quotes),
k AS (SELECT q.book_id, q.qat >= k.kickoff AS in_play
      FROM q JOIN ({kickoff_instants}) k ON k.match_id = q.match_id)
SELECT b.book_id, b.code,
       COUNT(*) FILTER (WHERE k.in_play = false) AS n_pre,
       COUNT(*) FILTER (WHERE k.in_play) AS n_in_play
FROM bookmakers b LEFT JOIN k ON k.book_id = b.book_id
GROUP BY b.book_id, b.code
