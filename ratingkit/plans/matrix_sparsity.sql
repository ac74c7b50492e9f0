SELECT n AS n_ratings, u AS n_users, b AS n_books, 100.0 * n / (CAST(u AS DOUBLE) * b) AS density_pct,
  100.0 - 100.0 * n / (CAST(u AS DOUBLE) * b) AS sparsity_pct
FROM (SELECT count(*) n, count(DISTINCT user_id) u, count(DISTINCT isbn) b FROM (SELECT DISTINCT row_id, user_id, isbn, rating FROM book_ratings WHERE rating BETWEEN 1 AND 10))
