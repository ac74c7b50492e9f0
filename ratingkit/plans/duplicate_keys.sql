SELECT 'catalog_isbn' AS check_name, isbn AS key_value, count(*) AS occurrences, count(*) - 1 AS surplus FROM book_catalog GROUP BY isbn HAVING count(*) > 1
UNION ALL SELECT 'feed_row_id', CAST(row_id AS VARCHAR), count(*), count(*) - 1 FROM book_ratings GROUP BY row_id HAVING count(*) > 1
UNION ALL SELECT 'feed_pair', CAST(user_id AS VARCHAR) || '|' || isbn, count(*), count(*) - 1 FROM (SELECT DISTINCT * FROM book_ratings) GROUP BY user_id, isbn HAVING count(*) > 1
