WITH t AS (SELECT DISTINCT row_id, user_id, isbn, rating FROM book_ratings WHERE rating BETWEEN 1 AND 10), rc AS (SELECT isbn, count(*) AS review_count FROM t GROUP BY isbn),
pairs AS (SELECT DISTINCT user_id, isbn FROM t WHERE isbn IN (SELECT isbn FROM book_catalog)),
ranked AS (SELECT p.user_id, CAST(row_number() OVER (PARTITION BY p.user_id ORDER BY rc.review_count DESC, p.isbn) AS INT) AS rank, p.isbn, rc.review_count
  FROM pairs p JOIN rc USING (isbn))
SELECT * FROM ranked WHERE rank <= 5
