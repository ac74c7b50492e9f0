SELECT isbn, 'Book Title: ' || book_title || chr(10) || ' Summary: ' || (CASE WHEN s IS NULL OR s IN ('', ' ') THEN 'None' ELSE s END) || chr(10) AS prompt
FROM (SELECT isbn, book_title, regexp_replace(regexp_replace(summary, '[^0-9a-zA-Z.,!?]', ' ', 'g'), ' +', ' ', 'g') AS s FROM (SELECT DISTINCT * FROM book_catalog))
