-- Mean negative log-likelihood of the result under market-average probabilities.
SELECT AVG(-ln(least(greatest(CASE label WHEN 0 THEN p_h WHEN 1 THEN p_d ELSE p_a END,
                              pow(2, -52)), 1 - pow(2, -52)))) AS log_loss,
       COUNT(*) AS n
FROM ({rows})
