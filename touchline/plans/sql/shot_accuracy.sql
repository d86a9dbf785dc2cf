-- Shots on target over shots for each side of each current match.
WITH cur AS (SELECT * FROM match_results
             QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1)
SELECT match_id,
       CAST(HST AS DOUBLE) / nullif(CAST(HS AS DOUBLE), 0) AS home_sot_ratio,
       CAST(AST AS DOUBLE) / nullif(CAST("AS" AS DOUBLE), 0) AS away_sot_ratio
FROM cur
