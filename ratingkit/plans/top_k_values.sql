WITH t AS (SELECT DISTINCT row_id, user_id, isbn, rating FROM book_ratings WHERE rating BETWEEN 1 AND 10), b AS (SELECT DISTINCT * FROM book_catalog),
v AS (SELECT 'user_id' AS variable, CAST(user_id AS VARCHAR) AS value FROM t
  UNION ALL SELECT 'isbn', isbn FROM t
  UNION ALL SELECT 'year_of_publication', CAST(year_of_publication AS VARCHAR) FROM b
  UNION ALL SELECT 'publisher', publisher FROM b
  UNION ALL SELECT 'book_author', book_author FROM b
  UNION ALL SELECT 'location', location FROM readers),
c AS (SELECT variable, value, count(*) AS count FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT variable, value, count, CAST(row_number() OVER (PARTITION BY variable ORDER BY count DESC, value) AS INT) AS rank FROM c) WHERE rank <= 10
