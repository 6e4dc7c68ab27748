WITH t AS (
    SELECT DISTINCT txn_id, TIMESTAMP '2024-09-01 00:00:00' + to_seconds("Time") AS event_time, received_at
    FROM card_txns
),
kept AS (SELECT * FROM t WHERE received_at <= event_time + INTERVAL 1 HOUR)
SELECT date_trunc('minute', event_time) AS window_start, count(DISTINCT txn_id) AS n,
       count(DISTINCT txn_id) / 60.0 AS rate_per_sec
FROM kept GROUP BY 1
