SELECT row_number() OVER (ORDER BY hype_score DESC NULLS LAST, product_id) AS rank, product_id, risk_level, hype_score,
       text_score, temporal_score, round_even(100 * five_star_pct * 10, 0) / 10 AS five_star_pct_display, burst_ratio,
       total_reviews, daily_max
FROM ({product_scores}) s
