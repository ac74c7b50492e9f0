SELECT r.user_id, (SELECT list(isbn ORDER BY row_id) FROM (SELECT DISTINCT row_id, user_id, isbn, rating FROM book_ratings WHERE rating BETWEEN 1 AND 10) t WHERE t.user_id = r.user_id) AS books_read FROM readers r
