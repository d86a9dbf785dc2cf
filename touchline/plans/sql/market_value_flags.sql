-- Strictly positive expected value at the BW price, per outcome.
SELECT match_id, coalesce(EV_H > 0, false) AS Value_H, coalesce(EV_D > 0, false) AS Value_D,
       coalesce(EV_A > 0, false) AS Value_A
FROM ({market_expected_values})
