WITH s AS ({product_scores}),
c AS (SELECT count(*) AS total, count(*) FILTER (WHERE risk_level = 'High') AS hi,
             count(*) FILTER (WHERE risk_level = 'Medium') AS md, count(*) FILTER (WHERE risk_level = 'Low') AS lo FROM s)
SELECT 'High' AS risk_level, hi AS n, coalesce(hi / nullif(total, 0), 0.0) AS share FROM c
UNION ALL SELECT 'Medium', md, coalesce(md / nullif(total, 0), 0.0) FROM c
UNION ALL SELECT 'Low', lo, coalesce(lo / nullif(total, 0), 0.0) FROM c
UNION ALL SELECT 'Total', total, coalesce(total / nullif(total, 0), 0.0) FROM c
