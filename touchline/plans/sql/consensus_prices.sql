-- Per match: mean, best and count of books' closing prices above 1, per outcome.
WITH c AS ({closing_prices})
SELECT match_id,
       AVG(close_H) FILTER (WHERE close_H > 1) AS avg_H,
       AVG(close_D) FILTER (WHERE close_D > 1) AS avg_D,
       AVG(close_A) FILTER (WHERE close_A > 1) AS avg_A,
       MAX(close_H) FILTER (WHERE close_H > 1) AS max_H,
       MAX(close_D) FILTER (WHERE close_D > 1) AS max_D,
       MAX(close_A) FILTER (WHERE close_A > 1) AS max_A,
       COUNT(*) FILTER (WHERE close_H > 1) AS n_books_H,
       COUNT(*) FILTER (WHERE close_D > 1) AS n_books_D,
       COUNT(*) FILTER (WHERE close_A > 1) AS n_books_A
FROM c GROUP BY match_id
