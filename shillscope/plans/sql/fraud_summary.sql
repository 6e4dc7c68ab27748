WITH s AS ({scored_txns})
SELECT count(*) AS total, count(*) FILTER (WHERE predicted_fraud = 1) AS flagged,
       count(*) FILTER (WHERE predicted_fraud = 0) AS safe,
       coalesce(count(*) FILTER (WHERE predicted_fraud = 1) / nullif(count(*), 0), 0.0) AS flagged_share,
       coalesce(count(*) FILTER (WHERE predicted_fraud = 0) / nullif(count(*), 0), 0.0) AS safe_share,
       coalesce(avg(fraud_proba) FILTER (WHERE predicted_fraud = 1), 0.0) AS mean_proba_flagged
FROM s
