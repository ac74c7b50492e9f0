WITH a AS (SELECT row_id,
  coalesce(max(rating) FILTER (WHERE model = 'catboost'), max(rating) FILTER (WHERE model = 'deepfm'), max(rating) FILTER (WHERE model = 'ncf')) AS rating,
  max(rating) FILTER (WHERE model = 'catboost') AS r_c, max(rating) FILTER (WHERE model = 'deepfm') AS r_d, max(rating) FILTER (WHERE model = 'ncf') AS r_n,
  max(predict) FILTER (WHERE model = 'catboost') AS catboost, max(predict) FILTER (WHERE model = 'deepfm') AS deepfm, max(predict) FILTER (WHERE model = 'ncf') AS ncf
  FROM oof_predictions GROUP BY row_id),
al AS (SELECT row_id, CAST(rating AS INT) AS rating, catboost, deepfm, ncf,
  coalesce(abs(r_c - rating) > 1e-5 * abs(rating), false) OR coalesce(abs(r_d - rating) > 1e-5 * abs(rating), false)
  OR coalesce(abs(r_n - rating) > 1e-5 * abs(rating), false) AS label_mismatch FROM a)
SELECT * FROM al
