WITH s AS ({scored_txns})
SELECT CAST(row_number() OVER (ORDER BY received_at DESC, txn_id DESC) AS INTEGER) AS position, txn_id,
       raw_time AS "Time", raw_amount AS Amount, fraud_proba, predicted_fraud, Class
FROM s ORDER BY position LIMIT 50
