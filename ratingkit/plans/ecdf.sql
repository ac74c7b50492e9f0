WITH v AS (SELECT 'rating' AS variable, CAST(rating AS DOUBLE) AS value FROM (SELECT DISTINCT row_id, user_id, isbn, rating FROM book_ratings WHERE rating BETWEEN 1 AND 10) UNION ALL SELECT 'age', age FROM readers WHERE age IS NOT NULL),
c AS (SELECT variable, value, count(*) AS count FROM v GROUP BY ALL)
SELECT variable, value, count, 100.0 * sum(count) OVER (PARTITION BY variable ORDER BY value) / sum(count) OVER (PARTITION BY variable) AS cum_pct FROM c
