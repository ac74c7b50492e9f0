SELECT year_of_publication AS year, count(*) AS n_books FROM (SELECT DISTINCT * FROM book_catalog) WHERE year_of_publication BETWEEN 1950 AND 2025 GROUP BY 1
