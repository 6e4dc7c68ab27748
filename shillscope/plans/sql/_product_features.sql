WITH c AS (SELECT * FROM ({clean_review_feed}) x WHERE length(text_clean) >= 5 AND product_id IS NOT NULL),
d AS (SELECT product_id, CAST(date AS DATE) AS day, count(*) AS cnt FROM c GROUP BY 1, 2),
q AS (SELECT *, quantile_cont(cnt, 0.75) OVER (PARTITION BY product_id) AS q75,
             day - lag(day) OVER (PARTITION BY product_id ORDER BY day) AS gap FROM d),
p AS (SELECT product_id, sum(cnt) AS total_reviews, avg(cnt) AS m, stddev_pop(cnt) AS s, max(cnt) AS daily_max,
             count(*) AS days_with_reviews, max(day) - min(day) AS span,
             count(*) FILTER (WHERE cnt > greatest(2 * q75, 3)) AS burst_days,
             avg(gap) AS gm, stddev_samp(gap) AS gs
      FROM q GROUP BY 1),
r AS (SELECT product_id, stddev_pop(rating) AS rs, avg(CASE WHEN rating = 5 THEN 1.0 ELSE 0.0 END) AS f
      FROM c GROUP BY 1),
x AS (SELECT p.*, round_even(m * 1e4, 0) / 1e4 AS daily_mean, round_even(s * 1e4, 0) / 1e4 AS daily_std, r.rs, r.f
      FROM p JOIN r USING (product_id))
SELECT product_id, total_reviews, daily_mean, daily_std, daily_max, days_with_reviews,
       round_even(daily_std / greatest(daily_mean, 1e-6) * 1e4, 0) / 1e4 AS daily_cv,
       round_even(total_reviews / greatest(span + 1, 1) * 1e4, 0) / 1e4 AS review_velocity,
       burst_days,
       round_even(burst_days / days_with_reviews * 1e4, 0) / 1e4 AS burst_ratio,
       coalesce(round_even(gm * 1e4, 0) / 1e4, 0.0) AS inter_gap_mean,
       coalesce(round_even(gs * 1e4, 0) / 1e4, 0.0) AS inter_gap_std,
       round_even(rs * 1e4, 0) / 1e4 AS rating_std,
       round_even(f * 1e4, 0) / 1e4 AS five_star_pct
FROM x
