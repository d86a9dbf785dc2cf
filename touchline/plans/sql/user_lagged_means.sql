-- Mean of each user's previous 3 and 10 values by (ts, event_id), this event excluded.
SELECT event_id, user_id, ts, value,
       CASE WHEN ok THEN AVG(value) OVER (PARTITION BY user_id, ok ORDER BY ts, event_id
                                          ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS value_roll3,
       CASE WHEN ok THEN AVG(value) OVER (PARTITION BY user_id, ok ORDER BY ts, event_id
                                          ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS value_roll10
FROM (SELECT *, user_id IS NOT NULL AND ts IS NOT NULL AS ok FROM events)
