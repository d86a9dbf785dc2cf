-- Five expanding time-ordered test folds over the training matches.
WITH p AS (SELECT match_id, row_number() OVER (ORDER BY Date, match_id) - 1 AS pos
           FROM ({training_matches})),
n AS (SELECT count(*) AS n, count(*) // 6 AS t FROM p)
SELECT p.match_id, p.pos,
       CAST(CASE WHEN n.t > 0 AND p.pos >= n.n - 5 * n.t
                 THEN (p.pos - (n.n - 5 * n.t)) // n.t ELSE -1 END AS INTEGER) AS test_fold
FROM p, n
