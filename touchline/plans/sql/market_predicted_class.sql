-- Most likely outcome under market-average probabilities, the earliest winning ties.
SELECT match_id, p_H, p_D, p_A,
       CAST(CASE WHEN p_H IS NULL OR p_D IS NULL OR p_A IS NULL THEN NULL
                 WHEN p_H >= p_D AND p_H >= p_A THEN 0
                 WHEN p_D >= p_A THEN 1 ELSE 2 END AS INTEGER) AS pred
FROM ({market_expected_values})
