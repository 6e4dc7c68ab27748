WITH r AS (SELECT * FROM score_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
SELECT request_id,
       CASE WHEN amount IS NULL THEN 'missing_amount' ELSE 'bad_time' END AS reason, submitted_at
FROM r
WHERE amount IS NULL OR txn_time IS NULL OR NOT regexp_full_match(txn_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
