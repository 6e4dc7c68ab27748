SELECT txn_id, fraud_proba, predicted_fraud, risk_tier, risk_pct, Class FROM ({scored_txns})
