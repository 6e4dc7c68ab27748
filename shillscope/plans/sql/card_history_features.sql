WITH t AS (SELECT txn_id, card_id, "Time" AS at, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS a
           FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id) = 1)
SELECT t.txn_id, t.card_id, count(h.txn_id) FILTER (WHERE h.at >= t.at - 3600) AS n_hour,
       count(h.txn_id) FILTER (WHERE h.at >= t.at - 86400) AS n_day,
       coalesce(sum(h.a) FILTER (WHERE h.at >= t.at - 86400), 0.0) AS amount_day,
       t.at - max(h.at) AS seconds_since_last, first(t.a) / nullif(avg(h.a), 0) AS amount_vs_usual
FROM t LEFT JOIN t h ON h.card_id = t.card_id AND h.at < t.at
GROUP BY t.txn_id, t.card_id, t.at
