WITH t AS (SELECT DISTINCT row_id, user_id, isbn, rating FROM book_ratings WHERE rating BETWEEN 1 AND 10),
c AS (SELECT 'user' AS kind, CAST(user_id AS VARCHAR) AS entity, count(*) AS count FROM t GROUP BY user_id
      UNION ALL SELECT 'book', isbn, count(*) FROM t GROUP BY isbn)
SELECT kind, row_number() OVER w AS rank, entity, count,
  100.0 * sum(count) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / (SELECT count(*) FROM t) AS cum_pct
FROM c WINDOW w AS (PARTITION BY kind ORDER BY count DESC, entity)
