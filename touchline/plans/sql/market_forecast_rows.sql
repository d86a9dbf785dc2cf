-- Current matches with a label and all three market-average implied probabilities.
WITH cur AS (SELECT * FROM match_results
             QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1),
inv AS (SELECT match_id,
               CASE FTR WHEN 'H' THEN 0 WHEN 'D' THEN 1 WHEN 'A' THEN 2 END AS label,
               CASE WHEN AvgH <> 0 THEN 1 / AvgH END AS ih,
               CASE WHEN AvgD <> 0 THEN 1 / AvgD END AS id,
               CASE WHEN AvgA <> 0 THEN 1 / AvgA END AS ia
        FROM cur),
p AS (SELECT match_id, label,
             ih / (coalesce(ih, 0) + coalesce(id, 0) + coalesce(ia, 0)) AS p_h,
             id / (coalesce(ih, 0) + coalesce(id, 0) + coalesce(ia, 0)) AS p_d,
             ia / (coalesce(ih, 0) + coalesce(id, 0) + coalesce(ia, 0)) AS p_a
      FROM inv)
SELECT * FROM p
WHERE label IS NOT NULL AND p_h IS NOT NULL AND p_d IS NOT NULL AND p_a IS NOT NULL
