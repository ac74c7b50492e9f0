WITH books AS (SELECT DISTINCT * FROM book_catalog)
SELECT 'summary' AS column_name, count(*) FILTER (WHERE summary IS NULL) AS missing FROM books
UNION ALL SELECT 'language', count(*) FILTER (WHERE language IS NULL) FROM books
UNION ALL SELECT 'category', count(*) FILTER (WHERE category IS NULL) FROM books
UNION ALL SELECT '*all*', count(*) FILTER (WHERE summary IS NULL AND language IS NULL AND category IS NULL) FROM books
