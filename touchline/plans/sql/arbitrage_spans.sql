-- Longest spans before kick-off in which the best standing prices guaranteed a profit.
WITH q AS (SELECT DISTINCT quote_id, match_id, book_id, upper(trim(selection)) AS sel, price,
                  timezone('UTC', quoted_at) AS qat
           FROM price_quotes WHERE market = '1X2'),
pre AS (SELECT q.*, k.kickoff FROM q JOIN ({kickoff_instants}) k ON k.match_id = q.match_id
        WHERE q.qat < k.kickoff AND sel IN ('H', 'D', 'A')),
standing AS (SELECT *, coalesce(lead(qat) OVER (PARTITION BY match_id, book_id, sel ORDER BY qat, quote_id), kickoff) AS until
             FROM pre),
moments AS (SELECT match_id, qat AS moment, any_value(kickoff) AS kickoff FROM pre GROUP BY ALL),
best AS (SELECT m.match_id, m.moment, m.kickoff,
                max(s.price) FILTER (WHERE s.sel = 'H') AS h,
                max(s.price) FILTER (WHERE s.sel = 'D') AS d,
                max(s.price) FILTER (WHERE s.sel = 'A') AS a
         FROM moments m LEFT JOIN standing s
              ON s.match_id = m.match_id AND s.qat <= m.moment AND m.moment < s.until AND s.price > 1
         GROUP BY ALL),
sums AS (SELECT *, 1 / h + 1 / d + 1 / a AS total,
                coalesce(1 / h + 1 / d + 1 / a < 1 - 1e-9, FALSE) AS sure,
                lead(moment, 1, kickoff) OVER (PARTITION BY match_id ORDER BY moment) AS next_at
         FROM best),
runs AS (SELECT *, count(*) FILTER (WHERE NOT sure) OVER (PARTITION BY match_id ORDER BY moment) AS run FROM sums)
SELECT match_id, min(moment) AS start_at, max(next_at) AS end_at, max(1 / total - 1) AS best_return
FROM runs WHERE sure GROUP BY match_id, run
