WITH books AS (SELECT DISTINCT * FROM book_catalog), cb AS (SELECT isbn, publisher, book_author, regexp_replace(regexp_replace(lower(book_title), '[^\p{L}\p{Nd}]+', ' ', 'g'), '^ +| +$', '', 'g') AS title_norm FROM books),
cc AS (SELECT cb.isbn,
  coalesce((SELECT count(*) FROM cb x WHERE x.publisher = cb.publisher), 0)::BIGINT AS publisher_book_count,
  coalesce((SELECT count(*) FROM cb x WHERE x.book_author = cb.book_author), 0)::BIGINT AS author_book_count,
  coalesce((SELECT count(*) FROM cb x WHERE x.title_norm = cb.title_norm), 0)::BIGINT AS title_count
  FROM cb)
SELECT * FROM cc
