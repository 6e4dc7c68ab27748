SELECT
    asin AS product_id,
    reviewerID AS reviewer_id,
    coalesce(reviewText, '') AS review_text,
    array_to_string(list_filter(
        string_split(trim(regexp_replace(regexp_replace(lower(coalesce(reviewText, '')),
            '(http|www)\S+', ' ', 'g'), '[^a-z0-9]+', ' ', 'g')), ' '),
        lambda t: length(t) > 1 AND NOT list_contains([
            'a','about','after','all','also','an','and','any','are','as','at','be','been','but','by','can',
            'could','did','do','does','for','from','had','has','have','he','here','how','i','if','in','into',
            'is','it','its','just','may','might','more','most','my','no','not','of','on','or','our','out',
            'over','she','should','so','some','such','than','that','the','their','then','there','they','this',
            'to','up','very','was','we','what','when','where','which','who','will','with','would','you','your'], t)),
        ' ') AS text_clean,
    least(greatest(coalesce(CASE WHEN isnan(r.v) THEN NULL ELSE r.v END, 3.0), 1.0), 5.0) AS rating,
    CASE WHEN unixReviewTime >= 0 AND unixReviewTime < 4102444800
         THEN make_timestamp(unixReviewTime * 1000000) ELSE TIMESTAMP '2020-01-01 00:00:00' END AS date,
    CASE WHEN upper(regexp_replace(label, '^\s+|\s+$', '', 'g')) IN ('CG', 'FAKE', '1', '1.0', 'TRUE') THEN 1
         WHEN upper(regexp_replace(label, '^\s+|\s+$', '', 'g')) IN ('OR', 'GENUINE', 'REAL', '0', '0.0', 'FALSE') THEN 0
         ELSE -1 END AS is_fake
FROM review_feed,
LATERAL (SELECT TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(overall, '^\s+|\s+$', '', 'g'),
        '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity|nan))')
        THEN regexp_replace(overall, '^\s+|\s+$', '', 'g') END AS DOUBLE) AS v) AS r
