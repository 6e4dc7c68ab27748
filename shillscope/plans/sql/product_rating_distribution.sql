WITH c AS (SELECT * FROM ({clean_review_feed}) x WHERE length(text_clean) >= 5 AND product_id IS NOT NULL),
s AS (SELECT CAST(unnest(range(1, 6)) AS INTEGER) AS stars)
SELECT p.product_id, s.stars, count(c.rating) AS n
FROM (SELECT DISTINCT product_id FROM c) p CROSS JOIN s
LEFT JOIN c ON c.product_id = p.product_id AND c.rating = s.stars
GROUP BY 1, 2
