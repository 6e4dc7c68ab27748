WITH s AS ({product_scores}), f AS ({product_features}),
j AS (SELECT f.*, s.is_anomaly FROM f JOIN s USING (product_id)),
l AS (UNPIVOT (SELECT is_anomaly, daily_mean, daily_std, CAST(daily_max AS DOUBLE) AS daily_max,
                      CAST(days_with_reviews AS DOUBLE) AS days_with_reviews, daily_cv, review_velocity,
                      CAST(burst_days AS DOUBLE) AS burst_days, burst_ratio, inter_gap_mean, inter_gap_std,
                      rating_std, five_star_pct FROM j)
      ON COLUMNS(* EXCLUDE (is_anomaly)) INTO NAME feature VALUE x),
-- Feature values carry 4 places, so means are taken over exact scaled integers.
m AS (SELECT feature,
             round_even(sum(CAST(round_even(x * 1e4, 0) AS BIGINT)) FILTER (WHERE is_anomaly = 1)
                 / count(x) FILTER (WHERE is_anomaly = 1) / 1e4 * 1e4, 0) / 1e4 AS anomalous,
             round_even(sum(CAST(round_even(x * 1e4, 0) AS BIGINT)) FILTER (WHERE is_anomaly = 0)
                 / count(x) FILTER (WHERE is_anomaly = 0) / 1e4 * 1e4, 0) / 1e4 AS normal
      FROM l GROUP BY feature),
r AS (SELECT *, round_even(anomalous / (normal + 1e-9) * 100, 0) / 100 AS ratio FROM m)
SELECT feature, anomalous, normal, ratio,
       CASE WHEN ratio IS NULL THEN NULL WHEN ratio > 1.2 THEN 'high' WHEN ratio > 0.9 THEN 'mid' ELSE 'low' END AS band
FROM r
