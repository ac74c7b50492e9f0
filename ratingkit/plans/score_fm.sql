WITH h AS (SELECT global_bias FROM factor_heads ORDER BY model LIMIT 1)
SELECT r.row_id,
  coalesce((SELECT global_bias FROM h), 0.0) + coalesce(u.bias, 0) + coalesce(b.bias, 0)
  + CASE WHEN u.factors IS NOT NULL AND b.factors IS NOT NULL
         THEN list_sum(list_transform(range(1, len(u.factors) + 1),
              lambda i: CAST(u.factors[i] AS DOUBLE) * CAST(b.factors[i] AS DOUBLE)))
         ELSE 0 END AS predict
FROM rating_requests r
LEFT JOIN reader_factors u ON u.user_id = r.user_id
LEFT JOIN book_factors b ON b.isbn = r.isbn
