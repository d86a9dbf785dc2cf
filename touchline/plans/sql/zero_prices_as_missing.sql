-- The model's three price triples of each current match, a price of 0 made NULL.
WITH cur AS (SELECT * FROM match_results
             QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1)
SELECT match_id, nullif(BWH, 0) AS BWH, nullif(BWD, 0) AS BWD, nullif(BWA, 0) AS BWA,
       nullif(AvgH, 0) AS AvgH, nullif(AvgD, 0) AS AvgD, nullif(AvgA, 0) AS AvgA,
       nullif(B365H, 0) AS B365H, nullif(B365D, 0) AS B365D, nullif(B365A, 0) AS B365A
FROM cur
