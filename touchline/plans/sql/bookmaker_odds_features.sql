-- Implied probabilities and cleaned prices of the BW, market-average and B365 books.
WITH cur AS (SELECT * FROM match_results
             QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1),
bw AS (SELECT match_id, nullif(BWH, 0) AS oh, nullif(BWD, 0) AS od, nullif(BWA, 0) AS oa,
         coalesce(1 / nullif(BWH, 0), 0) + coalesce(1 / nullif(BWD, 0), 0) + coalesce(1 / nullif(BWA, 0), 0) AS s
  FROM cur),
avg AS (SELECT match_id, nullif(AvgH, 0) AS oh, nullif(AvgD, 0) AS od, nullif(AvgA, 0) AS oa,
         coalesce(1 / nullif(AvgH, 0), 0) + coalesce(1 / nullif(AvgD, 0), 0) + coalesce(1 / nullif(AvgA, 0), 0) AS s
  FROM cur),
b365 AS (SELECT match_id, nullif(B365H, 0) AS oh, nullif(B365D, 0) AS od, nullif(B365A, 0) AS oa,
         coalesce(1 / nullif(B365H, 0), 0) + coalesce(1 / nullif(B365D, 0), 0) + coalesce(1 / nullif(B365A, 0), 0) AS s
  FROM cur)
SELECT bw.match_id,
       (1 / bw.oh) / nullif(bw.s, 0) AS bw_imp_H,
       (1 / bw.od) / nullif(bw.s, 0) AS bw_imp_D,
       (1 / bw.oa) / nullif(bw.s, 0) AS bw_imp_A,
       bw.oh AS bw_odds_H,
       bw.od AS bw_odds_D,
       bw.oa AS bw_odds_A,
       (1 / avg.oh) / nullif(avg.s, 0) AS avg_imp_H,
       (1 / avg.od) / nullif(avg.s, 0) AS avg_imp_D,
       (1 / avg.oa) / nullif(avg.s, 0) AS avg_imp_A,
       avg.oh AS avg_odds_H,
       avg.od AS avg_odds_D,
       avg.oa AS avg_odds_A,
       (1 / b365.oh) / nullif(b365.s, 0) AS b365_imp_H,
       (1 / b365.od) / nullif(b365.s, 0) AS b365_imp_D,
       (1 / b365.oa) / nullif(b365.s, 0) AS b365_imp_A,
       b365.oh AS b365_odds_H,
       b365.od AS b365_odds_D,
       b365.oa AS b365_odds_A
FROM bw JOIN avg ON avg.match_id = bw.match_id JOIN b365 ON b365.match_id = bw.match_id
