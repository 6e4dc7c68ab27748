WITH d AS ({daily}),
q AS (SELECT *, quantile_cont(cnt, 0.75) OVER (PARTITION BY product_id) AS q75 FROM d),
p AS (SELECT product_id, count(*) AS days_with_reviews,
             count(*) FILTER (WHERE cnt > greatest(2 * q75, 3)) AS burst_days
      FROM q GROUP BY 1),
r AS (SELECT *, round_even(burst_days / days_with_reviews * 1e4, 0) / 1e4 AS burst_ratio FROM p)
SELECT CAST(row_number() OVER (ORDER BY burst_days DESC, burst_ratio DESC, product_id) AS INTEGER) AS rank,
       product_id, burst_days, days_with_reviews, burst_ratio
FROM r ORDER BY rank LIMIT 5
