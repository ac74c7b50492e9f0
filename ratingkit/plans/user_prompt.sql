WITH t AS (SELECT DISTINCT row_id, user_id, isbn, rating FROM book_ratings WHERE rating BETWEEN 1 AND 10), rc AS (SELECT isbn, count(*) AS review_count FROM t GROUP BY isbn),
pairs AS (SELECT DISTINCT user_id, isbn FROM t WHERE isbn IN (SELECT isbn FROM book_catalog)),
ranked AS (SELECT p.user_id, CAST(row_number() OVER (PARTITION BY p.user_id ORDER BY rc.review_count DESC, p.isbn) AS INT) AS rank, p.isbn, rc.review_count
  FROM pairs p JOIN rc USING (isbn)),
top AS (SELECT * FROM ranked WHERE rank <= 5),
b AS (SELECT isbn, book_title, regexp_replace(regexp_replace(summary, '[^0-9a-zA-Z.,!?]', ' ', 'g'), ' +', ' ', 'g') AS s0 FROM (SELECT DISTINCT * FROM book_catalog)),
bc AS (SELECT isbn, book_title, CASE WHEN s0 IS NULL OR s0 IN ('', ' ') THEN 'None' ELSE s0 END AS s FROM b),
lines AS (SELECT top.user_id, top.rank, CAST(top.rank AS VARCHAR) || '. Book Title: ' || bc.book_title || chr(10) || ' Summary: '
   || CASE WHEN length(bc.s) >= 100 THEN substr(bc.s, 1, 100) || ' ...' ELSE bc.s END || chr(10) AS line
   FROM top JOIN bc USING (isbn)),
raters AS (SELECT user_id FROM readers WHERE user_id IN (SELECT user_id FROM t))
SELECT r.user_id,
  (['Zero', 'One', 'Two', 'Three', 'Four', 'Five'])[(SELECT count(*) FROM lines l WHERE l.user_id = r.user_id) + 1]
  || ' Books That You Read' || chr(10)
  || coalesce((SELECT string_agg(line, '' ORDER BY rank) FROM lines l WHERE l.user_id = r.user_id), '') AS prompt
FROM raters r
