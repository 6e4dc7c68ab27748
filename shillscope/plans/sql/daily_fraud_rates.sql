WITH s AS ({scored_txns})
SELECT CAST(floor(raw_time / 86400) AS BIGINT) AS day, count(*) AS transactions,
       count(*) FILTER (WHERE predicted_fraud = 1) AS flagged,
       count(*) FILTER (WHERE predicted_fraud = 1) / count(*) AS flagged_share,
       avg(fraud_proba) AS mean_proba, count(*) FILTER (WHERE Class = 1) AS labelled_frauds
FROM s GROUP BY 1
