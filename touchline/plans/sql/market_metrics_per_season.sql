-- Market-average forecast quality per season: n, log loss, Brier score, accuracy.
SELECT s.Season, COUNT(*) AS n,
       AVG(-ln(least(greatest(CASE r.label WHEN 0 THEN r.p_h WHEN 1 THEN r.p_d ELSE r.p_a END,
                              pow(2, -52)), 1 - pow(2, -52)))) AS log_loss,
       AVG(pow(r.p_h - CAST(r.label = 0 AS INT), 2) + pow(r.p_d - CAST(r.label = 1 AS INT), 2)
           + pow(r.p_a - CAST(r.label = 2 AS INT), 2)) AS brier,
       AVG(CAST(CASE WHEN r.p_h >= r.p_d AND r.p_h >= r.p_a THEN 0
                     WHEN r.p_d >= r.p_a THEN 1 ELSE 2 END = r.label AS DOUBLE)) AS accuracy
FROM ({market_forecast_rows}) r JOIN ({current_seasons}) s ON s.match_id = r.match_id
WHERE s.Season IS NOT NULL
GROUP BY s.Season
