-- Season of each current match (from 1 July), NULL when the date does not parse.
WITH cur AS (SELECT * FROM match_results
             QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1),
dates AS (SELECT DISTINCT match_id, Date_raw, Date FROM ({day_first_dates})),
d AS (SELECT c.match_id, d.Date,
             year(d.Date) - CASE WHEN month(d.Date) < 7 THEN 1 ELSE 0 END AS y
      FROM cur c JOIN dates d ON d.match_id = c.match_id AND d.Date_raw IS NOT DISTINCT FROM c.Date)
SELECT match_id, Date,
       CASE WHEN Date IS NOT NULL THEN printf('%d/%02d', y, (y + 1) % 100) END AS Season
FROM d
