WITH train AS (
  SELECT DISTINCT row_id, user_id, isbn FROM book_ratings WHERE rating BETWEEN 1 AND 10
), readers_seen AS (
  SELECT user_id, count(*) AS n FROM train GROUP BY user_id
), books_seen AS (
  SELECT isbn, count(*) AS n FROM train GROUP BY isbn
)
SELECT model, coalesce(r.n, 0) <= 1 AS reader_cold, coalesce(b.n, 0) <= 1 AS book_cold,
       count(*) AS n, sqrt(avg((predict - rating) ** 2)) AS rmse,
       avg(abs(predict - rating)) AS mae, avg(predict - rating) AS mean_error
FROM oof_predictions
LEFT JOIN readers_seen r USING (user_id)
LEFT JOIN books_seen b USING (isbn)
WHERE predict IS NOT NULL
GROUP BY ALL
