WITH d AS ({daily}),
q AS (SELECT *, quantile_cont(cnt, 0.75) OVER (PARTITION BY product_id) AS q75 FROM d)
SELECT product_id, day, cnt, q75 FROM q WHERE cnt > greatest(2 * q75, 3)
