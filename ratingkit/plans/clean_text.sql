SELECT isbn, CASE WHEN s IS NULL OR s IN ('', ' ') THEN 'None' ELSE s END AS summary_clean FROM (SELECT isbn, regexp_replace(regexp_replace(summary, '[^0-9a-zA-Z.,!?]', ' ', 'g'), ' +', ' ', 'g') AS s FROM (SELECT DISTINCT * FROM book_catalog))
