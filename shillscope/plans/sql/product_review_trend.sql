WITH d AS ({daily})
SELECT product_id, day, cnt,
       avg(cnt) OVER (PARTITION BY product_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_mean
FROM d
