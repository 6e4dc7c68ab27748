SELECT product_id, avg(fake_prob) AS text_score, count(*) AS n_scored
FROM ({feed_fake_probs}) p WHERE product_id IS NOT NULL GROUP BY 1
