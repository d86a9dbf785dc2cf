-- Kick-off per match as UTC: parsed day-first Date plus 'HH:MM' Time from the
-- current results row, else from the latest fixture version.
WITH cur AS (SELECT * FROM match_results
             QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1),
fix AS (SELECT * FROM upcoming_matches
        QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY published_at DESC) = 1),
dates AS (SELECT DISTINCT match_id, Date_raw, Date FROM ({day_first_dates})),
played AS (SELECT c.match_id, d.Date AS day, trim(c.Time) AS t FROM cur c
           JOIN dates d ON d.match_id = c.match_id AND d.Date_raw IS NOT DISTINCT FROM c.Date),
planned AS (SELECT match_id,
                   CAST(CASE
                     WHEN regexp_full_match(trim(Date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(Date), '%d/%m/%Y')
                     WHEN regexp_full_match(trim(Date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(trim(Date), '%d/%m/%y')
                     WHEN regexp_full_match(trim(Date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(Date), '%Y-%m-%d')
                   END AS DATE) AS day, trim(Time) AS t
            FROM fix),
inst AS (SELECT match_id, 1 AS src,
                CASE WHEN regexp_full_match(t, '[0-9]{1,2}:[0-9]{2}')
                      AND CAST(split_part(t, ':', 1) AS INT) < 24 AND CAST(split_part(t, ':', 2) AS INT) < 60
                     THEN CAST(day AS TIMESTAMP) + to_hours(CAST(split_part(t, ':', 1) AS INT))
                          + to_minutes(CAST(split_part(t, ':', 2) AS INT)) END AS kickoff
         FROM played
         UNION ALL
         SELECT match_id, 0,
                CASE WHEN regexp_full_match(t, '[0-9]{1,2}:[0-9]{2}')
                      AND CAST(split_part(t, ':', 1) AS INT) < 24 AND CAST(split_part(t, ':', 2) AS INT) < 60
                     THEN CAST(day AS TIMESTAMP) + to_hours(CAST(split_part(t, ':', 1) AS INT))
                          + to_minutes(CAST(split_part(t, ':', 2) AS INT)) END
         FROM planned)
SELECT match_id, arg_max(kickoff, src) AS kickoff
FROM inst WHERE kickoff IS NOT NULL GROUP BY match_id
