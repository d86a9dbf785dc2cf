-- Matches played, points and goals of every team and season.
WITH cur AS (SELECT * FROM match_results
             QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1),
m AS (SELECT s.Season, c.HomeTeam AS h, c.AwayTeam AS a, c.FTHG AS hg, c.FTAG AS ag
      FROM cur c JOIN ({current_seasons}) s ON s.match_id = c.match_id
      WHERE s.Date IS NOT NULL AND c.FTHG IS NOT NULL AND c.FTAG IS NOT NULL),
sides AS (SELECT Season, h AS team, hg AS own, ag AS other FROM m
          UNION ALL SELECT Season, a, ag, hg FROM m),
clean AS (SELECT Season, own, other,
                 regexp_replace(team, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS Team
          FROM sides)
SELECT Season, Team, count(*) AS played,
       CAST(sum(CASE WHEN own > other THEN 3 WHEN own = other THEN 1 ELSE 0 END) AS BIGINT) AS points,
       CAST(sum(own) AS BIGINT) AS goals_for, CAST(sum(other) AS BIGINT) AS goals_against
FROM clean WHERE Team IS NOT NULL GROUP BY Season, Team
