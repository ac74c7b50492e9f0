WITH b AS (SELECT DISTINCT * FROM book_catalog), top AS (SELECT publisher FROM b WHERE publisher IS NOT NULL GROUP BY publisher ORDER BY count(*) DESC, publisher LIMIT 5)
SELECT publisher, year_of_publication AS year, count(*) AS n_books FROM b WHERE publisher IN (SELECT publisher FROM top) AND year_of_publication IS NOT NULL GROUP BY ALL
