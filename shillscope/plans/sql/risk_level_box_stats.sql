SELECT risk_level, count(*) AS n, min(hype_score) AS min, quantile_cont(hype_score, 0.25) AS q1,
       quantile_cont(hype_score, 0.5) AS median, quantile_cont(hype_score, 0.75) AS q3, max(hype_score) AS max,
       avg(hype_score) AS mean
FROM ({product_scores}) s WHERE hype_score IS NOT NULL GROUP BY 1
