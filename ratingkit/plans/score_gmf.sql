SELECT r.row_id, h.model,
  h.global_bias
  + CASE WHEN u.factors IS NOT NULL AND b.factors IS NOT NULL
         THEN list_sum(list_transform(range(1, len(h.head) + 1), lambda i: CAST(h.head[i] AS DOUBLE) * CAST(u.factors[i] AS DOUBLE) * CAST(b.factors[i] AS DOUBLE)))
         ELSE 0 END
  + CASE WHEN h.use_bias THEN coalesce(u.bias, 0) + coalesce(b.bias, 0) ELSE 0 END AS predict
FROM rating_requests r CROSS JOIN factor_heads h
LEFT JOIN reader_factors u ON u.user_id = r.user_id
LEFT JOIN book_factors b ON b.isbn = r.isbn
