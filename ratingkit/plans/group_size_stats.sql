WITH t AS (SELECT DISTINCT row_id, user_id, isbn, rating FROM book_ratings WHERE rating BETWEEN 1 AND 10), b AS (SELECT DISTINCT * FROM book_catalog)
SELECT 'ratings_per_user' AS measure, count(CAST(c AS DOUBLE)) AS count, avg(CAST(c AS DOUBLE)) AS mean, stddev_samp(CAST(c AS DOUBLE)) AS std, min(CAST(c AS DOUBLE)) AS min, quantile_cont(CAST(c AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(c AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(c AS DOUBLE), 0.75) AS p75, max(CAST(c AS DOUBLE)) AS max FROM (SELECT count(*) c FROM t GROUP BY user_id)
UNION ALL SELECT 'ratings_per_book', count(CAST(c AS DOUBLE)) AS count, avg(CAST(c AS DOUBLE)) AS mean, stddev_samp(CAST(c AS DOUBLE)) AS std, min(CAST(c AS DOUBLE)) AS min, quantile_cont(CAST(c AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(c AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(c AS DOUBLE), 0.75) AS p75, max(CAST(c AS DOUBLE)) AS max FROM (SELECT count(*) c FROM t GROUP BY isbn)
UNION ALL SELECT 'books_per_author', count(CAST(c AS DOUBLE)) AS count, avg(CAST(c AS DOUBLE)) AS mean, stddev_samp(CAST(c AS DOUBLE)) AS std, min(CAST(c AS DOUBLE)) AS min, quantile_cont(CAST(c AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(c AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(c AS DOUBLE), 0.75) AS p75, max(CAST(c AS DOUBLE)) AS max FROM (SELECT count(*) c FROM b WHERE book_author IS NOT NULL GROUP BY book_author)
