WITH q AS (SELECT quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.75) AS q3 FROM readers),
f AS (SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT q1, q3, lower_fence, upper_fence,
  (SELECT min(age) FROM readers WHERE age >= lower_fence AND age <= upper_fence) AS lower_whisker,
  (SELECT max(age) FROM readers WHERE age >= lower_fence AND age <= upper_fence) AS upper_whisker,
  (SELECT count(*) FROM readers WHERE age < lower_fence OR age > upper_fence) AS n_outliers,
  100.0 * (SELECT count(*) FROM readers WHERE age < lower_fence OR age > upper_fence) / (SELECT count(*) FROM readers) AS outlier_pct
FROM f
