SELECT model, row_id, CASE WHEN predict IS NULL THEN NULL
  WHEN predict - floor(predict) <= 0.1 THEN floor(predict)
  WHEN predict - floor(predict) >= 0.9 THEN ceil(predict) ELSE predict END AS predict FROM oof_predictions
