-- The constant home-advantage feature of every current match.
SELECT DISTINCT match_id, 1.0::DOUBLE AS HomeAdvantage FROM match_results
