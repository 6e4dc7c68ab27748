WITH c AS (SELECT *, CAST(date AS DATE) AS day FROM ({feed_fake_probs}) p),
d AS (SELECT product_id, day, count(*) AS cnt FROM c WHERE product_id IS NOT NULL GROUP BY ALL),
q AS (SELECT *, quantile_cont(cnt, 0.75) OVER (PARTITION BY product_id) AS q75 FROM d),
b AS (SELECT product_id, day, day - CAST(row_number() OVER (PARTITION BY product_id ORDER BY day) AS INTEGER) AS run
      FROM q WHERE cnt > greatest(2 * q75, 3) AND day <> DATE '2020-01-01'),
k AS (SELECT *, min(day) OVER (PARTITION BY product_id, run) AS first_day, max(day) OVER (PARTITION BY product_id, run) AS last_day FROM b),
m AS (SELECT c.*, first_day, last_day FROM c JOIN k USING (product_id, day)),
served AS (SELECT reviewer_id FROM m GROUP BY reviewer_id HAVING count(DISTINCT product_id) > 1),
copied AS (SELECT text_clean FROM c GROUP BY text_clean HAVING count(DISTINCT reviewer_id) > 1 AND len(string_split(text_clean, ' ')) > 5)
SELECT product_id, first_day, last_day, count(*) AS reviews, count(DISTINCT reviewer_id) AS reviewers,
       count(DISTINCT reviewer_id) FILTER (WHERE reviewer_id IN (SELECT reviewer_id FROM served WHERE reviewer_id IS NOT NULL)) AS repeat_reviewers,
       avg(CAST(rating = 5 AS INTEGER)) AS five_star_share, avg(fake_prob) AS mean_fake_prob,
       count(*) FILTER (WHERE text_clean IN (SELECT text_clean FROM copied)) AS copied_reviews
FROM m GROUP BY ALL
