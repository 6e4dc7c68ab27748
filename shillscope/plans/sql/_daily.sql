SELECT product_id, CAST(date AS DATE) AS day, count(*) AS cnt, avg(rating) AS rating_mean
FROM ({clean_review_feed}) c
WHERE length(text_clean) >= 5 AND product_id IS NOT NULL
GROUP BY 1, 2
