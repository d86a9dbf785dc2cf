-- Share of matches whose most likely outcome (first wins ties) was the result.
SELECT AVG(CAST(CASE WHEN p_h >= p_d AND p_h >= p_a THEN 0
                     WHEN p_d >= p_a THEN 1 ELSE 2 END = label AS DOUBLE)) AS accuracy,
       COUNT(*) AS n
FROM ({rows})
