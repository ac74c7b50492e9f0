WITH f AS (SELECT isbn, year_of_publication, unnest(cats) AS category FROM (SELECT isbn, year_of_publication, CASE WHEN category IS NOT NULL AND regexp_full_match(category, '^\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]$')
  THEN list_transform(regexp_extract_all(category, '(''[^'']*''|"[^"]*")', 1), lambda s: substr(s, 2, length(s) - 2))
  ELSE []::VARCHAR[] END AS cats FROM (SELECT DISTINCT * FROM book_catalog))),
cnt AS (SELECT category, count(*) AS count FROM f GROUP BY category), top AS (SELECT category FROM cnt ORDER BY count DESC, category LIMIT 20),
d AS (SELECT DISTINCT isbn, year_of_publication, category FROM f)
SELECT category, count(*) AS n_books, avg(year_of_publication) AS mean_year FROM d WHERE category IN (SELECT category FROM top) GROUP BY category
