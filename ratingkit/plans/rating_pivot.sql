WITH t AS (SELECT DISTINCT row_id, user_id, isbn, rating FROM book_ratings WHERE rating BETWEEN 1 AND 10),
u AS (SELECT user_id FROM t GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 50),
b AS (SELECT isbn FROM t GROUP BY isbn ORDER BY count(*) DESC, isbn LIMIT 50)
SELECT user_id, isbn, avg(rating) AS mean_rating FROM t WHERE user_id IN (SELECT user_id FROM u) AND isbn IN (SELECT isbn FROM b) GROUP BY ALL
