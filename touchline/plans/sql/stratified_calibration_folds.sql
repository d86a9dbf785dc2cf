-- Three calibration folds per label: consecutive near-equal blocks in time order.
WITH r AS (SELECT match_id, label,
                  row_number() OVER (PARTITION BY label ORDER BY Date, match_id) - 1 AS r,
                  count(*) OVER (PARTITION BY label) AS c
           FROM ({training_matches}))
SELECT match_id, label, CAST((3 * r) // c AS INTEGER) AS cal_fold FROM r
