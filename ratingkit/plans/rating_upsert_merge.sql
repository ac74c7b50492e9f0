SELECT user_id, isbn, arg_max(rating, row_id) AS rating, max(row_id) AS row_id
FROM (SELECT DISTINCT * FROM book_ratings WHERE rating BETWEEN 1 AND 10)
GROUP BY user_id, isbn
