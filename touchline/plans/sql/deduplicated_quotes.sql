-- One row per quote_id from the price feed; re-sends are identical rows.
SELECT DISTINCT quote_id, match_id, book_id, market, selection, line, price, quoted_at, received_at
FROM price_quotes
