SELECT 'fake' AS direction, CAST(row_number() OVER (ORDER BY coef DESC, term) AS INTEGER) AS rank, term,
       round_even(coef * 1e4, 0) / 1e4 AS coef
FROM text_model_terms QUALIFY rank <= 25
UNION ALL
SELECT 'genuine', CAST(row_number() OVER (ORDER BY coef ASC, term) AS INTEGER) AS rank, term,
       round_even(coef * 1e4, 0) / 1e4
FROM text_model_terms QUALIFY rank <= 25
