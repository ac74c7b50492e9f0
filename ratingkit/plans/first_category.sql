SELECT isbn, split_part(CASE WHEN starts_with(category, '[') THEN substr(category, 2, greatest(length(category) - 2, 0)) ELSE category END, ', ', 1) AS category FROM (SELECT DISTINCT * FROM book_catalog)
