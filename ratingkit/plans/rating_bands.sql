WITH t AS (SELECT DISTINCT row_id, user_id, isbn, rating FROM book_ratings WHERE rating BETWEEN 1 AND 10), bands(band) AS (VALUES ('low'), ('mid'), ('high'))
SELECT band, (SELECT count(*) FROM t WHERE (CASE WHEN rating <= 5 THEN 'low' WHEN rating >= 8 THEN 'high' ELSE 'mid' END) = band) AS count,
  100.0 * (SELECT count(*) FROM t WHERE (CASE WHEN rating <= 5 THEN 'low' WHEN rating >= 8 THEN 'high' ELSE 'mid' END) = band) / (SELECT count(*) FROM t) AS share_pct
FROM bands
