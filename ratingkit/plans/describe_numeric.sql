SELECT 'book_ratings' AS table_name, 'rating' AS column_name, count(CAST(rating AS DOUBLE)) AS count, avg(CAST(rating AS DOUBLE)) AS mean, stddev_samp(CAST(rating AS DOUBLE)) AS std, min(CAST(rating AS DOUBLE)) AS min, quantile_cont(CAST(rating AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(rating AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(rating AS DOUBLE), 0.75) AS p75, max(CAST(rating AS DOUBLE)) AS max FROM (SELECT DISTINCT row_id, user_id, isbn, rating FROM book_ratings WHERE rating BETWEEN 1 AND 10)
UNION ALL SELECT 'readers', 'age', count(age) AS count, avg(age) AS mean, stddev_samp(age) AS std, min(age) AS min, quantile_cont(age, 0.25) AS p25, quantile_cont(age, 0.5) AS p50, quantile_cont(age, 0.75) AS p75, max(age) AS max FROM readers
UNION ALL SELECT 'book_catalog', 'year_of_publication', count(year_of_publication) AS count, avg(year_of_publication) AS mean, stddev_samp(year_of_publication) AS std, min(year_of_publication) AS min, quantile_cont(year_of_publication, 0.25) AS p25, quantile_cont(year_of_publication, 0.5) AS p50, quantile_cont(year_of_publication, 0.75) AS p75, max(year_of_publication) AS max FROM (SELECT DISTINCT * FROM book_catalog)
