-- Training label of each current match: H 0, D 1, A 2, anything else NULL.
WITH cur AS (SELECT * FROM match_results
             QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1)
SELECT match_id, FTR,
       CAST(CASE FTR WHEN 'H' THEN 0 WHEN 'D' THEN 1 WHEN 'A' THEN 2 END AS INTEGER) AS label
FROM cur
