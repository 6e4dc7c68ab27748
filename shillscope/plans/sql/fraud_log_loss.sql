WITH s AS ({scored_txns})
SELECT count(*) AS n, avg(greatest(z, 0) - z * Class + ln(1 + exp(-abs(z)))) AS log_loss
FROM s WHERE Class IS NOT NULL
