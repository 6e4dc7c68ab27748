WITH s AS (SELECT risk_level, CAST(least(floor(hype_score / 5) + 1, 20) AS INTEGER) AS bin
           FROM ({product_scores}) x WHERE hype_score IS NOT NULL),
g AS (SELECT l AS risk_level, CAST(b AS INTEGER) AS bin
      FROM (SELECT unnest(['High', 'Medium', 'Low']) AS l), (SELECT unnest(range(1, 21)) AS b))
SELECT g.risk_level, g.bin, 5.0 * (g.bin - 1) AS lo, 5.0 * g.bin AS hi, count(s.bin) AS n
FROM g LEFT JOIN s USING (risk_level, bin) GROUP BY g.risk_level, g.bin
