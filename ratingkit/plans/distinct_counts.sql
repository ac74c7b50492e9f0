SELECT 'book_catalog' AS table_name, 'isbn' AS column_name, count(DISTINCT isbn) AS n_distinct FROM book_catalog UNION ALL SELECT 'book_catalog' AS table_name, 'book_title' AS column_name, count(DISTINCT book_title) AS n_distinct FROM book_catalog UNION ALL SELECT 'book_catalog' AS table_name, 'book_author' AS column_name, count(DISTINCT book_author) AS n_distinct FROM book_catalog UNION ALL SELECT 'book_catalog' AS table_name, 'year_of_publication' AS column_name, count(DISTINCT year_of_publication) AS n_distinct FROM book_catalog UNION ALL SELECT 'book_catalog' AS table_name, 'publisher' AS column_name, count(DISTINCT publisher) AS n_distinct FROM book_catalog UNION ALL SELECT 'book_catalog' AS table_name, 'img_url' AS column_name, count(DISTINCT img_url) AS n_distinct FROM book_catalog UNION ALL SELECT 'book_catalog' AS table_name, 'language' AS column_name, count(DISTINCT language) AS n_distinct FROM book_catalog UNION ALL SELECT 'book_catalog' AS table_name, 'category' AS column_name, count(DISTINCT category) AS n_distinct FROM book_catalog UNION ALL SELECT 'book_catalog' AS table_name, 'summary' AS column_name, count(DISTINCT summary) AS n_distinct FROM book_catalog UNION ALL SELECT 'book_catalog' AS table_name, 'img_path' AS column_name, count(DISTINCT img_path) AS n_distinct FROM book_catalog UNION ALL SELECT 'readers', 'user_id', count(DISTINCT user_id) FROM readers UNION ALL SELECT 'readers', 'location', count(DISTINCT location) FROM readers UNION ALL SELECT 'readers', 'age', count(DISTINCT age) FROM readers
