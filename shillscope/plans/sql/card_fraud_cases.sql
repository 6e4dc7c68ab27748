WITH f AS (SELECT s.*, t.card_id, CASE WHEN isnan(s.raw_amount) THEN NULL ELSE s.raw_amount END AS a
           FROM ({scored_txns}) s JOIN (SELECT DISTINCT txn_id, card_id FROM card_txns) t USING (txn_id)
           WHERE predicted_fraud = 1),
o AS (SELECT *, coalesce(raw_time - lag(raw_time) OVER w > 86400, true) AS opens FROM f WINDOW w AS (PARTITION BY card_id ORDER BY raw_time)),
c AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY card_id ORDER BY raw_time, opens DESC, txn_id ROWS UNBOUNDED PRECEDING) AS k FROM o)
SELECT card_id, min(raw_time) AS first_time, max(raw_time) AS last_time, count(*) AS flagged, coalesce(sum(a), 0.0) AS amount,
       max(fraud_proba) AS max_proba, count(*) FILTER (WHERE Class = 1) AS confirmed
FROM c GROUP BY card_id, k
