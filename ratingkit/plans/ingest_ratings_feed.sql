SELECT DISTINCT row_id, user_id, isbn, rating FROM book_ratings WHERE rating BETWEEN 1 AND 10
