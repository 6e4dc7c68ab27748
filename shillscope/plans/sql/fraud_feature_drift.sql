WITH t AS (SELECT "Time" // 86400 AS day, txn_id, COLUMNS('^V[0-9]+$'), Amount, ip_risk, CAST(merchant_risk AS DOUBLE) AS merchant_risk
           FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id) = 1),
l AS (SELECT day, feature, CASE WHEN isnan(x) THEN NULL ELSE x END AS x
      FROM t UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (day, txn_id))))),
e AS (SELECT feature, quantile_disc(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges FROM l WHERE day < 7 GROUP BY feature),
b AS (SELECT l.feature, day, CASE WHEN x IS NULL THEN 10 ELSE len(list_filter(coalesce(edges, []), lambda v: v < x)) END AS bin FROM l JOIN e USING (feature)),
r AS (SELECT feature, bin, count(*) AS n FROM b WHERE day < 7 GROUP BY ALL),
d AS (SELECT feature, day, bin, count(*) AS n FROM b WHERE day >= 7 GROUP BY ALL),
g AS (SELECT feature, day, sum(n) AS transactions, coalesce(sum(n) FILTER (WHERE bin = 10), 0) AS missing FROM d GROUP BY ALL),
s AS (SELECT g.*, greatest(coalesce(r.n, 0) / sum(r.n) OVER (PARTITION BY g.feature, g.day), 0.0001) AS p,
             greatest(coalesce(d.n, 0) / transactions, 0.0001) AS q
      FROM g, range(11) k(bin) LEFT JOIN r ON r.feature = g.feature AND r.bin = k.bin
      LEFT JOIN d ON d.feature = g.feature AND d.day = g.day AND d.bin = k.bin)
SELECT feature, day, CAST(first(transactions) AS BIGINT) AS transactions, CAST(first(missing) AS BIGINT) AS missing,
       sum((q - p) * ln(q / p)) AS psi
FROM s GROUP BY feature, day
