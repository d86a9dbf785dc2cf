-- Kick-off time text of each current match, as delivered.
WITH cur AS (SELECT * FROM match_results
             QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1)
SELECT match_id, CAST(Time AS VARCHAR) AS Time FROM cur
