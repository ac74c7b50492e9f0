WITH t AS (SELECT DISTINCT row_id, user_id, isbn, rating FROM book_ratings WHERE rating BETWEEN 1 AND 10)
SELECT 'user' AS kind, CAST(user_id AS VARCHAR) AS entity, count(*) AS n_ratings, avg(rating) AS mean_rating FROM t GROUP BY user_id
UNION ALL SELECT 'book', isbn, count(*), avg(rating) FROM t GROUP BY isbn
