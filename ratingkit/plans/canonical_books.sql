WITH b AS (SELECT isbn, regexp_replace(regexp_replace(lower(book_title), '[^\p{L}\p{Nd}]+', ' ', 'g'), '^ +| +$', '', 'g') AS title_norm, regexp_replace(regexp_replace(lower(book_author), '[^\p{L}\p{Nd}]+', ' ', 'g'), '^ +| +$', '', 'g') AS author_norm FROM (SELECT DISTINCT * FROM book_catalog)),
c AS (SELECT title_norm, author_norm, min(isbn) AS m FROM b WHERE title_norm IS NOT NULL AND author_norm IS NOT NULL GROUP BY ALL),
canon AS (SELECT b.isbn, b.title_norm, b.author_norm, coalesce(c.m, b.isbn) AS canonical_id
  FROM b LEFT JOIN c ON b.title_norm = c.title_norm AND b.author_norm = c.author_norm)
SELECT * FROM canon
