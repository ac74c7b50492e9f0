SELECT model, fold, count(predict) AS n, count(*) FILTER (WHERE predict IS NULL) AS n_null,
  avg((predict - rating) ^ 2) AS mse, sqrt(avg((predict - rating) ^ 2)) AS rmse, avg(abs(predict - rating)) AS mae,
  sqrt(avg((predict - rating) ^ 2) + 1e-6) AS loss_rmse
FROM oof_predictions GROUP BY GROUPING SETS ((model, fold), (model))
