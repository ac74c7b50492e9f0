WITH books AS (SELECT DISTINCT * FROM book_catalog)
SELECT isbn, book_title, book_author, publisher,
       coalesce(language, (SELECT language FROM (SELECT language, count(*) c FROM books WHERE language IS NOT NULL GROUP BY language) ORDER BY c DESC, language LIMIT 1)) AS language,
       split_part(CASE WHEN starts_with(category, '[') THEN substr(category, 2, greatest(length(category) - 2, 0)) ELSE category END, ', ', 1) AS category, year_of_publication,
       floor(year_of_publication / 10) * 10 AS publication_range
FROM books
