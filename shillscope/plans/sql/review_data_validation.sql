WITH s AS (
    SELECT avg(length(coalesce(reviewText, ''))) AS mean_len,
           count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS null_ratings,
           count(DISTINCT asin) AS products
    FROM review_feed,
    LATERAL (SELECT TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(overall, '^\s+|\s+$', '', 'g'),
            '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity|nan))')
            THEN regexp_replace(overall, '^\s+|\s+$', '', 'g') END AS DOUBLE) AS v)
)
SELECT 'short_texts' AS issue, 'Average review text is very short' AS detail FROM s WHERE mean_len < 10
UNION ALL SELECT 'null_ratings', CAST(null_ratings AS VARCHAR) || ' null ratings' FROM s WHERE null_ratings > 0
UNION ALL SELECT 'single_product', 'Only one product found' FROM s WHERE products < 2
