-- Change of each margin-free probability from a book's opening to its closing prices.
WITH q AS (SELECT DISTINCT quote_id, match_id, book_id, upper(trim(selection)) AS sel, price,
                  timezone('UTC', quoted_at) AS qat
           FROM price_quotes WHERE market = '1X2'),
pre AS (SELECT q.* FROM q JOIN ({kickoff_instants}) k ON k.match_id = q.match_id
        WHERE q.qat < k.kickoff),
e AS (SELECT match_id, book_id,
             arg_min_null(price, (qat, quote_id)) FILTER (WHERE sel = 'H') AS oh,
             arg_min_null(price, (qat, quote_id)) FILTER (WHERE sel = 'D') AS od,
             arg_min_null(price, (qat, quote_id)) FILTER (WHERE sel = 'A') AS oa,
             arg_max_null(price, (qat, quote_id)) FILTER (WHERE sel = 'H') AS ch,
             arg_max_null(price, (qat, quote_id)) FILTER (WHERE sel = 'D') AS cd,
             arg_max_null(price, (qat, quote_id)) FILTER (WHERE sel = 'A') AS ca
      FROM pre GROUP BY match_id, book_id),
i AS (SELECT match_id, book_id,
             CASE WHEN oh <> 0 THEN 1 / oh END AS ioh, CASE WHEN od <> 0 THEN 1 / od END AS iod,
             CASE WHEN oa <> 0 THEN 1 / oa END AS ioa, CASE WHEN ch <> 0 THEN 1 / ch END AS ich,
             CASE WHEN cd <> 0 THEN 1 / cd END AS icd, CASE WHEN ca <> 0 THEN 1 / ca END AS ica
      FROM e),
t AS (SELECT *, nullif(coalesce(ioh, 0) + coalesce(iod, 0) + coalesce(ioa, 0), 0) AS so,
                nullif(coalesce(ich, 0) + coalesce(icd, 0) + coalesce(ica, 0), 0) AS sc
      FROM i)
SELECT match_id, book_id, ich / sc - ioh / so AS move_H, icd / sc - iod / so AS move_D,
       ica / sc - ioa / so AS move_A
FROM t
