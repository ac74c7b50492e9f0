WITH b AS (SELECT DISTINCT * FROM book_catalog), ta AS (SELECT book_author AS v, count(*) c FROM b WHERE book_author IS NOT NULL GROUP BY 1 ORDER BY c DESC, v LIMIT 1), tp AS (SELECT publisher AS v, count(*) c FROM b WHERE publisher IS NOT NULL GROUP BY 1 ORDER BY c DESC, v LIMIT 1), tl AS (SELECT language AS v, count(*) c FROM b WHERE language IS NOT NULL GROUP BY 1 ORDER BY c DESC, v LIMIT 1)
SELECT count(*) AS n_books, count(DISTINCT book_title) AS n_titles, count(DISTINCT book_author) AS n_authors,
  count(DISTINCT publisher) AS n_publishers, count(DISTINCT language) AS n_languages,
  (SELECT v FROM ta) AS top_author, (SELECT c FROM ta) AS top_author_count,
  (SELECT v FROM tp) AS top_publisher, (SELECT c FROM tp) AS top_publisher_count,
  (SELECT v FROM tl) AS top_language, (SELECT c FROM tl) AS top_language_count,
  min(year_of_publication) AS min_year, max(year_of_publication) AS max_year,
  100.0 * count(summary) / count(*) AS summary_pct, 100.0 * count(category) / count(*) AS category_pct,
  100.0 * count(*) FILTER (WHERE img_path IN (SELECT img_path FROM cover_images)) / count(*) AS image_pct
FROM b
