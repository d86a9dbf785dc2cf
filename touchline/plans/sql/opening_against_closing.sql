-- Per bookmaker, how often the winning outcome opened at a higher price than it closed at.
WITH cur AS (SELECT match_id, FTR FROM match_results
             QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1),
p AS (SELECT o.book_id,
             CASE cur.FTR WHEN 'H' THEN open_H WHEN 'D' THEN open_D WHEN 'A' THEN open_A END AS o,
             CASE cur.FTR WHEN 'H' THEN close_H WHEN 'D' THEN close_D WHEN 'A' THEN close_A END AS c
      FROM ({opening_prices}) o JOIN ({closing_prices}) c ON c.match_id = o.match_id AND c.book_id = o.book_id
      JOIN cur ON cur.match_id = o.match_id)
SELECT b.book_id, b.code, count(p.o) AS n_matches, count(CASE WHEN p.o > p.c THEN 1 END) AS n_beat,
       CASE WHEN count(p.o) > 0 THEN count(CASE WHEN p.o > p.c THEN 1 END) / count(p.o) END AS beat_share
FROM bookmakers b LEFT JOIN p ON p.book_id = b.book_id AND p.o > 1 AND p.c > 1
GROUP BY b.book_id, b.code
