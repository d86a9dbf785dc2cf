-- Ordinal home strength of each current match: H 2, D 1, A 0, anything else NULL.
WITH cur AS (SELECT * FROM match_results
             QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1)
SELECT match_id, FTR,
       CAST(CASE FTR WHEN 'H' THEN 2 WHEN 'D' THEN 1 WHEN 'A' THEN 0 END AS INTEGER) AS strength
FROM cur
