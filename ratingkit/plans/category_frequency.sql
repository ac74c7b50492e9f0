WITH f AS (SELECT isbn, year_of_publication, unnest(cats) AS category FROM (SELECT isbn, year_of_publication, CASE WHEN category IS NOT NULL AND regexp_full_match(category, '^\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]$')
  THEN list_transform(regexp_extract_all(category, '(''[^'']*''|"[^"]*")', 1), lambda s: substr(s, 2, length(s) - 2))
  ELSE []::VARCHAR[] END AS cats FROM (SELECT DISTINCT * FROM book_catalog))),
cnt AS (SELECT category, count(*) AS count FROM f GROUP BY category)
SELECT category, count, CAST(row_number() OVER (ORDER BY count DESC, category) AS INT) AS rank,
  (SELECT sum(count) FROM cnt)::BIGINT AS total_entries, (SELECT count(*) FROM cnt) AS distinct_entries
FROM cnt ORDER BY count DESC, category LIMIT 30
