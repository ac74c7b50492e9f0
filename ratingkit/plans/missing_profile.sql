SELECT column_name, missing, 100.0 * missing / n AS missing_pct, 100.0 - 100.0 * missing / n AS completeness_pct,
  CAST(row_number() OVER (ORDER BY missing DESC, position) AS INT) AS rank FROM (SELECT 'isbn' AS column_name, 1 AS position, count(*) FILTER (WHERE isbn IS NULL) AS missing, count(*) AS n FROM book_catalog UNION ALL SELECT 'book_title' AS column_name, 2 AS position, count(*) FILTER (WHERE book_title IS NULL) AS missing, count(*) AS n FROM book_catalog UNION ALL SELECT 'book_author' AS column_name, 3 AS position, count(*) FILTER (WHERE book_author IS NULL) AS missing, count(*) AS n FROM book_catalog UNION ALL SELECT 'year_of_publication' AS column_name, 4 AS position, count(*) FILTER (WHERE year_of_publication IS NULL OR isnan(year_of_publication)) AS missing, count(*) AS n FROM book_catalog UNION ALL SELECT 'publisher' AS column_name, 5 AS position, count(*) FILTER (WHERE publisher IS NULL) AS missing, count(*) AS n FROM book_catalog UNION ALL SELECT 'img_url' AS column_name, 6 AS position, count(*) FILTER (WHERE img_url IS NULL) AS missing, count(*) AS n FROM book_catalog UNION ALL SELECT 'language' AS column_name, 7 AS position, count(*) FILTER (WHERE language IS NULL) AS missing, count(*) AS n FROM book_catalog UNION ALL SELECT 'category' AS column_name, 8 AS position, count(*) FILTER (WHERE category IS NULL) AS missing, count(*) AS n FROM book_catalog UNION ALL SELECT 'summary' AS column_name, 9 AS position, count(*) FILTER (WHERE summary IS NULL) AS missing, count(*) AS n FROM book_catalog UNION ALL SELECT 'img_path' AS column_name, 10 AS position, count(*) FILTER (WHERE img_path IS NULL) AS missing, count(*) AS n FROM book_catalog)
