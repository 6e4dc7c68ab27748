WITH RECURSIVE t AS (
    SELECT txn_id, card_id, coalesce(Amount, 0.0) AS a,
           row_number() OVER (PARTITION BY card_id ORDER BY "Time", txn_id) AS k
    FROM (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id) = 1)
),
h AS (
    SELECT txn_id, card_id, k, a AS state FROM t WHERE k = 1
    UNION ALL
    SELECT t.txn_id, t.card_id, t.k, 0.5 * h.state + t.a FROM h JOIN t ON t.card_id = h.card_id AND t.k = h.k + 1
)
SELECT txn_id, card_id, state FROM h
