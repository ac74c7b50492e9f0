WITH m AS (SELECT model, row_id, avg(predict) AS p FROM test_predictions GROUP BY ALL),
w AS (SELECT model, 1.0 / (SELECT count(DISTINCT model) FROM test_predictions) AS weight FROM (SELECT DISTINCT model FROM test_predictions)),
b AS (SELECT row_id, sum(weight * p) AS p FROM m JOIN w USING (model) GROUP BY row_id)
SELECT r.row_id, r.user_id, r.isbn, CAST(CASE WHEN b.p < 1 THEN 1.0 WHEN b.p > 10 THEN 10.0 ELSE b.p END AS DOUBLE) AS rating FROM rating_requests r LEFT JOIN b USING (row_id)
