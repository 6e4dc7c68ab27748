WITH s AS ({scored_txns}),
b AS (SELECT CAST(least(floor(50 * fraud_proba) + 1, 50) AS INTEGER) AS bin, Class FROM s),
g AS (SELECT CAST(unnest(range(1, 51)) AS INTEGER) AS bin)
SELECT g.bin, (g.bin - 1) / 50.0 AS lo, g.bin / 50.0 AS hi, count(b.bin) AS n,
       count(b.bin) FILTER (WHERE b.Class = 1) AS n_fraud
FROM g LEFT JOIN b USING (bin) GROUP BY g.bin
