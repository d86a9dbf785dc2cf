-- Margin-free probabilities of each current match's BW home, draw and away prices.
WITH cur AS (SELECT * FROM match_results
             QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1),
i AS (SELECT match_id,
             CASE WHEN BWH <> 0 THEN 1 / BWH END AS ih,
             CASE WHEN BWD <> 0 THEN 1 / BWD END AS id,
             CASE WHEN BWA <> 0 THEN 1 / BWA END AS ia
      FROM cur),
s AS (SELECT *, coalesce(ih, 0) + coalesce(id, 0) + coalesce(ia, 0) AS total FROM i)
SELECT match_id,
       CASE WHEN total <> 0 THEN ih / total END AS imp_H,
       CASE WHEN total <> 0 THEN id / total END AS imp_D,
       CASE WHEN total <> 0 THEN ia / total END AS imp_A
FROM s
