WITH t AS (SELECT DISTINCT row_id, user_id, isbn, rating FROM book_ratings WHERE rating BETWEEN 1 AND 10),
a AS (SELECT count(*) n, count(DISTINCT user_id) u, count(DISTINCT isbn) b, avg(rating) mean, quantile_cont(rating, 0.5) median,
             stddev_samp(rating) std, min(rating) mn, max(rating) mx,
             count(*) FILTER (WHERE rating <= 5) lo, count(*) FILTER (WHERE rating >= 8) hi FROM t)
SELECT n AS n_ratings, u AS n_users, b AS n_books, mean, CAST(median AS DOUBLE) AS median, std, CAST(mn AS INT) AS min, CAST(mx AS INT) AS max,
  CAST((SELECT rating FROM (SELECT rating, count(*) c FROM t WHERE rating IS NOT NULL GROUP BY rating) ORDER BY c DESC, rating LIMIT 1) AS INT) AS mode,
  100.0 * n / (CAST(u AS DOUBLE) * b) AS density_pct, 100.0 - 100.0 * n / (CAST(u AS DOUBLE) * b) AS sparsity_pct,
  (SELECT count(*) FROM (SELECT count(*) c FROM t GROUP BY user_id) WHERE c = 1) AS single_users,
  (SELECT count(*) FROM (SELECT count(*) c FROM t GROUP BY isbn) WHERE c = 1) AS single_books,
  100.0 * lo / n AS low_pct, 100.0 * (n - lo - hi) / n AS mid_pct, 100.0 * hi / n AS high_pct
FROM a
