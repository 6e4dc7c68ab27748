WITH c AS (SELECT row_number() OVER () AS rid, * FROM ({clean_review_feed}) x WHERE length(text_clean) >= 5),
tok AS (SELECT rid, string_split(text_clean, ' ') AS t FROM c),
terms AS (SELECT rid, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM tok),
tf AS (SELECT rid, term, count(*) AS tf FROM terms GROUP BY ALL),
j AS (SELECT tf.rid, (1 + ln(tf.tf)) * m.idf AS raw, m.coef FROM tf JOIN text_model_terms m USING (term)),
s AS (SELECT rid, sum(raw * raw) AS ss, sum(raw * coef) AS dot FROM j GROUP BY rid),
z AS (SELECT c.*, (SELECT first(intercept) FROM text_model_terms) + coalesce(s.dot / sqrt(s.ss), 0.0) AS z
      FROM c LEFT JOIN s USING (rid))
SELECT z.*, round_even(1.0 / (1.0 + exp(-z)) * 1e4, 0) / 1e4 AS fake_prob FROM z
