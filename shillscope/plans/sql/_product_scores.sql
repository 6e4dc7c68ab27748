WITH t AS (SELECT product_id, avg(fake_prob) AS text_score FROM ({feed_fake_probs}) p
           WHERE product_id IS NOT NULL GROUP BY 1),
f AS ({product_features}),
a AS (SELECT product_id,
             round_even(CAST(('0x' || substr(md5('42:' || product_id), 1, 8)) AS UBIGINT) / 4294967296.0 * 1e4, 0) / 1e4
                 AS temporal_score
      FROM t),
j AS (SELECT t.product_id, t.text_score, a.temporal_score, CAST(a.temporal_score >= 0.85 AS INTEGER) AS is_anomaly,
             f.five_star_pct, f.burst_ratio, f.total_reviews, f.daily_mean, f.daily_max
      FROM t JOIN a USING (product_id) LEFT JOIN f USING (product_id)),
h AS (SELECT *, round_even(least(greatest(100 * (0.45 * text_score + 0.35 * temporal_score + 0.10 * five_star_pct
                 + 0.10 * burst_ratio), 0), 100) * 100, 0) / 100 AS hype_score FROM j)
SELECT *, CASE WHEN hype_score IS NULL THEN NULL WHEN hype_score <= 32 THEN 'Low'
               WHEN hype_score <= 65 THEN 'Medium' ELSE 'High' END AS risk_level
FROM h
