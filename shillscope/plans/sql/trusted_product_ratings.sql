WITH r AS (SELECT *, is_fake = 0 OR (is_fake = -1 AND fake_prob < 0.5) AS trusted FROM ({feed_fake_probs}) p WHERE product_id IS NOT NULL)
SELECT product_id, count(*) AS reviews, count(*) FILTER (WHERE trusted) AS trusted_reviews, avg(rating) AS rating_shown,
       avg(rating) FILTER (WHERE trusted) AS rating_trusted
FROM r GROUP BY product_id
