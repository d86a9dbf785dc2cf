-- Mean over matches of the squared error summed over the three outcomes.
SELECT AVG(pow(p_h - CAST(label = 0 AS INT), 2) + pow(p_d - CAST(label = 1 AS INT), 2)
           + pow(p_a - CAST(label = 2 AS INT), 2)) AS brier,
       COUNT(*) AS n
FROM ({rows})
