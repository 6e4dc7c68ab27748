WITH s AS (SELECT * FROM ({scored_txns}) x WHERE Class IS NOT NULL),
pairs AS (SELECT sum(CASE WHEN a.fraud_proba > b.fraud_proba THEN 1.0 WHEN a.fraud_proba = b.fraud_proba THEN 0.5 ELSE 0 END)
                 / (count(*)) AS auc
          FROM s a JOIN s b ON a.Class = 1 AND b.Class = 0),
t AS (SELECT unnest([0.5, 0.15]) AS threshold),
c AS (SELECT t.threshold,
             count(*) FILTER (WHERE Class = 0 AND fraud_proba < threshold) AS tn,
             count(*) FILTER (WHERE Class = 0 AND fraud_proba >= threshold) AS fp,
             count(*) FILTER (WHERE Class = 1 AND fraud_proba < threshold) AS fn,
             count(*) FILTER (WHERE Class = 1 AND fraud_proba >= threshold) AS tp
      FROM t, s GROUP BY t.threshold),
r AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall FROM c)
SELECT threshold, tn, fp, fn, tp, 100.0 * (tp + tn) / (tn + fp + fn + tp) AS accuracy, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1, (SELECT auc FROM pairs) AS roc_auc
FROM r
