-- Matches of the earliest season in time order, the first 85 percent marked for training.
WITH s AS (SELECT * FROM ({current_seasons}) WHERE Date IS NOT NULL),
e AS (SELECT * FROM s WHERE Season = (SELECT min(Season) FROM s)),
p AS (SELECT match_id, row_number() OVER (ORDER BY Date, match_id) - 1 AS pos,
             count(*) OVER () AS n FROM e)
SELECT match_id, pos, pos < floor(0.85 * n) AS is_train FROM p
