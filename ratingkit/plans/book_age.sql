WITH books AS (SELECT DISTINCT * FROM book_catalog), ages AS (SELECT isbn, CASE WHEN year_of_publication < 1950 THEN 1950.0 WHEN year_of_publication > 2025 THEN 2025.0 ELSE year_of_publication END AS year_of_publication_clipped FROM books)
SELECT isbn, year_of_publication_clipped, 2025.0 - year_of_publication_clipped AS age_of_book FROM ages
