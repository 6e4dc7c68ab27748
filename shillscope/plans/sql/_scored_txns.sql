WITH t AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id) = 1),
p AS (SELECT first(amount_mean) AS am, first(amount_std) AS sd, first(intercept) AS b, first(threshold) AS thr
      FROM fraud_model),
w AS (
    SELECT txn_id, CAST("Time" AS DOUBLE) AS "Time", coalesce(COLUMNS('^V[0-9]+$'), 0.0),
           coalesce(Amount, 0.0) AS Amount,
           coalesce((Amount - am) / (sd + 1e-6), 0.0) AS amount_scaled,
           (("Time" % 86400 + 86400) % 86400) / 86400.0 AS time_mod_day,
           CAST(('0x' || substr(md5('42:ip:' || CAST(txn_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS ip_risk_dummy,
           CAST(CAST(('0x' || substr(md5('42:device:' || CAST(txn_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 2 AS DOUBLE) AS device_flag_dummy,
           CAST(('0x' || substr(md5('42:merchant:' || CAST(txn_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS merchant_risk_dummy
    FROM t, p
),
l AS (UNPIVOT w ON COLUMNS(* EXCLUDE (txn_id)) INTO NAME feature VALUE x),
z AS (SELECT l.txn_id, first(p.b) + sum(m.coef * (l.x - m.center) / m.scale) AS z
      FROM l JOIN fraud_model m USING (feature), p GROUP BY l.txn_id),
s AS (SELECT z.txn_id, z.z, 1.0 / (1.0 + exp(-z.z)) AS fraud_proba FROM z)
SELECT s.txn_id, s.z, s.fraud_proba, CAST(s.fraud_proba >= p.thr AS INTEGER) AS predicted_fraud,
       CASE WHEN s.fraud_proba >= 0.20 THEN 'HIGH' WHEN s.fraud_proba >= 0.15 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier,
       CAST(floor(100 * s.fraud_proba) AS INTEGER) AS risk_pct, t.Class, t."Time" AS raw_time, t.Amount AS raw_amount,
       t.received_at
FROM s JOIN t USING (txn_id), p
