-- Quotes whose match is in neither the results nor the fixtures.
SELECT DISTINCT q.quote_id, q.match_id, q.book_id, q.market, q.selection, q.line, q.price,
       q.quoted_at, q.received_at
FROM price_quotes q
WHERE q.match_id NOT IN (SELECT match_id FROM match_results)
  AND q.match_id NOT IN (SELECT match_id FROM upcoming_matches)
