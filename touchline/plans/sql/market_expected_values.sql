-- Market-average probabilities and expected profit per unit stake at the raw BW price.
WITH cur AS (SELECT * FROM match_results
             QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1),
i AS (SELECT match_id, BWH, BWD, BWA,
             CASE WHEN AvgH <> 0 THEN 1 / AvgH END AS ih,
             CASE WHEN AvgD <> 0 THEN 1 / AvgD END AS id,
             CASE WHEN AvgA <> 0 THEN 1 / AvgA END AS ia
      FROM cur),
s AS (SELECT *, coalesce(ih, 0) + coalesce(id, 0) + coalesce(ia, 0) AS total FROM i),
p AS (SELECT match_id, BWH, BWD, BWA,
             CASE WHEN total <> 0 THEN ih / total END AS p_H,
             CASE WHEN total <> 0 THEN id / total END AS p_D,
             CASE WHEN total <> 0 THEN ia / total END AS p_A
      FROM s)
SELECT match_id, p_H, p_D, p_A,
       p_H * BWH - 1 AS EV_H, p_D * BWD - 1 AS EV_D, p_A * BWA - 1 AS EV_A
FROM p
