SELECT CAST(row_number() OVER (ORDER BY hype_score DESC, product_id) AS INTEGER) AS rank, product_id, hype_score,
       risk_level, total_reviews, daily_max
FROM ({product_scores}) s WHERE hype_score IS NOT NULL ORDER BY rank LIMIT 5
