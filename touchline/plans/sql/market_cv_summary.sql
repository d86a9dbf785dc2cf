-- Market-average forecast metrics over five expanding time folds of the training
-- matches: unweighted means over folds and the fold list in order.
WITH f AS ({expanding_test_folds}),
r AS (SELECT f.test_fold AS fold, m.label, m.p_h, m.p_d, m.p_a
      FROM f JOIN ({market_forecast_rows}) m ON m.match_id = f.match_id
      WHERE f.test_fold >= 0),
per_fold AS (
  SELECT fold, COUNT(*) AS n,
         AVG(-ln(least(greatest(CASE label WHEN 0 THEN p_h WHEN 1 THEN p_d ELSE p_a END,
                                pow(2, -52)), 1 - pow(2, -52)))) AS log_loss,
         AVG(pow(p_h - CAST(label = 0 AS INT), 2) + pow(p_d - CAST(label = 1 AS INT), 2)
             + pow(p_a - CAST(label = 2 AS INT), 2)) AS brier,
         AVG(CAST(CASE WHEN p_h >= p_d AND p_h >= p_a THEN 0
                       WHEN p_d >= p_a THEN 1 ELSE 2 END = label AS DOUBLE)) AS accuracy
  FROM r GROUP BY fold)
SELECT AVG(log_loss) AS log_loss, AVG(brier) AS brier, AVG(accuracy) AS accuracy,
       list({'fold': fold, 'n': n, 'log_loss': log_loss, 'brier': brier, 'accuracy': accuracy}
            ORDER BY fold) AS folds
FROM per_fold
