WITH s AS ({product_scores}),
l AS (SELECT product_id, 'Text Fake Prob' AS signal, text_score AS v FROM s
      UNION ALL SELECT product_id, 'Temporal Anomaly', temporal_score FROM s
      UNION ALL SELECT product_id, '5-Star %', five_star_pct FROM s
      UNION ALL SELECT product_id, 'Burst Ratio', burst_ratio FROM s),
v AS (SELECT product_id, signal, least(100 * coalesce(v, 0.0), 100.0) AS value FROM l)
SELECT product_id, signal, value,
       CASE WHEN value > 60 THEN 'high' WHEN value > 35 THEN 'medium' ELSE 'low' END AS band
FROM v
