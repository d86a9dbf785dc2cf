-- Mean of each account's previous 3 and 10 values by (ts, event_id), this event excluded.
SELECT event_id, user_id, ts, value,
       CASE WHEN user_id IS NOT NULL THEN AVG(value) OVER (PARTITION BY user_id ORDER BY ts, event_id
                                                           ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS value_roll3,
       CASE WHEN user_id IS NOT NULL THEN AVG(value) OVER (PARTITION BY user_id ORDER BY ts, event_id
                                                           ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS value_roll10
FROM account_events
