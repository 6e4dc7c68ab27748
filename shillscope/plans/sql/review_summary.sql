SELECT count(*) AS reviews, count(DISTINCT product_id) AS products,
       count(*) FILTER (WHERE is_fake >= 0) AS labelled, count(*) FILTER (WHERE is_fake = 1) AS fake_reviews,
       avg(fake_prob) AS mean_fake_prob
FROM ({feed_fake_probs}) p
