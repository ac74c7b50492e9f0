WITH m AS (SELECT row_id, avg(predict) AS p FROM test_predictions WHERE model = 'catboost' GROUP BY row_id)
SELECT r.row_id, r.user_id, r.isbn, CAST(CASE WHEN m.p < 1 THEN 1.0 WHEN m.p > 10 THEN 10.0 ELSE m.p END AS DOUBLE) AS rating FROM rating_requests r LEFT JOIN m USING (row_id)
