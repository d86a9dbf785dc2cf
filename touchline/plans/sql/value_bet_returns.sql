-- Flags, wins, profit and return of backing each flagged outcome at the BW price.
WITH cur AS (SELECT * FROM match_results
             QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1),
inv AS (SELECT FTR, BWH, BWD, BWA,
               CASE WHEN AvgH <> 0 THEN 1 / AvgH END AS ih,
               CASE WHEN AvgD <> 0 THEN 1 / AvgD END AS id,
               CASE WHEN AvgA <> 0 THEN 1 / AvgA END AS ia
        FROM cur WHERE FTR IN ('H', 'D', 'A')),
p AS (SELECT *, coalesce(ih, 0) + coalesce(id, 0) + coalesce(ia, 0) AS total FROM inv),
bets AS (
  SELECT 'H' AS outcome, FTR = 'H' AS won, CASE WHEN FTR = 'H' THEN BWH - 1 ELSE -1 END AS ret,
         (ih / nullif(total, 0)) * BWH - 1 > 0 AS flagged FROM p
  UNION ALL
  SELECT 'D', FTR = 'D', CASE WHEN FTR = 'D' THEN BWD - 1 ELSE -1 END,
         (id / nullif(total, 0)) * BWD - 1 > 0 FROM p
  UNION ALL
  SELECT 'A', FTR = 'A', CASE WHEN FTR = 'A' THEN BWA - 1 ELSE -1 END,
         (ia / nullif(total, 0)) * BWA - 1 > 0 FROM p),
s AS (SELECT outcome, COUNT(*) AS n_flags, COUNT(*) FILTER (WHERE won) AS n_won,
             SUM(ret) AS profit
      FROM bets WHERE flagged GROUP BY outcome)
SELECT o.outcome, coalesce(s.n_flags, 0) AS n_flags, coalesce(s.n_won, 0) AS n_won,
       coalesce(s.profit, 0.0) AS profit, s.profit / s.n_flags AS roi
FROM (VALUES ('H'), ('D'), ('A')) o(outcome) LEFT JOIN s ON s.outcome = o.outcome
