SELECT row_number() OVER (ORDER BY hype_score DESC, product_id) AS position, product_id, hype_score, risk_level,
       text_score, temporal_score, printf('%.1f%%', round_even(100 * five_star_pct * 10, 0) / 10) AS five_star_text,
       burst_ratio, total_reviews, daily_max
FROM ({product_scores}) s
WHERE risk_level IN ('High', 'Medium', 'Low') AND hype_score BETWEEN 0 AND 100
