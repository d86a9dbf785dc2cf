-- Every results row projected to the columns the forecast needs, values unchanged.
SELECT match_id, Date, Time, HomeTeam, AwayTeam, FTR, FTHG, FTAG, HS, "AS", HST, AST, HF, AF,
       HC, AC, HY, AY, HR, AR, BWH, BWD, BWA, AvgH, AvgD, AvgA, B365H, B365D, B365A
FROM match_results
