SELECT isbn, CASE WHEN category IS NOT NULL AND regexp_full_match(category, '^\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]$')
  THEN list_transform(regexp_extract_all(category, '(''[^'']*''|"[^"]*")', 1), lambda s: substr(s, 2, length(s) - 2))
  ELSE []::VARCHAR[] END AS categories FROM (SELECT DISTINCT * FROM book_catalog)
