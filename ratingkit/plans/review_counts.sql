WITH books AS (SELECT DISTINCT * FROM book_catalog), train AS (SELECT DISTINCT row_id, user_id, isbn, rating FROM book_ratings WHERE rating BETWEEN 1 AND 10), pb AS (SELECT b.isbn, b.publisher, b.book_author, (SELECT count(*) FROM train t WHERE t.isbn = b.isbn) AS n FROM books b),
rc AS (SELECT pb.isbn,
  coalesce((SELECT sum(n) FROM pb x WHERE x.publisher = pb.publisher), 0)::BIGINT AS publisher_review_count,
  coalesce((SELECT sum(n) FROM pb x WHERE x.book_author = pb.book_author), 0)::BIGINT AS author_review_count FROM pb)
SELECT * FROM rc
