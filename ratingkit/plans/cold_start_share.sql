WITH t AS (SELECT DISTINCT row_id, user_id, isbn, rating FROM book_ratings WHERE rating BETWEEN 1 AND 10)
SELECT 'user' AS kind, count(*) AS n_entities, count(*) FILTER (WHERE c = 1) AS n_single, 100.0 * count(*) FILTER (WHERE c = 1) / count(*) AS share_pct
FROM (SELECT count(*) c FROM t GROUP BY user_id)
UNION ALL SELECT 'book', count(*), count(*) FILTER (WHERE c = 1), 100.0 * count(*) FILTER (WHERE c = 1) / count(*) FROM (SELECT count(*) c FROM t GROUP BY isbn)
