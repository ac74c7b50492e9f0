WITH v AS (
  SELECT 'age' AS variable, age AS x FROM readers WHERE age IS NOT NULL
  UNION ALL SELECT 'year_of_publication', year_of_publication FROM (SELECT DISTINCT * FROM book_catalog) WHERE year_of_publication IS NOT NULL
  UNION ALL SELECT 'rating', CAST(rating AS DOUBLE) FROM (SELECT DISTINCT row_id, user_id, isbn, rating FROM book_ratings WHERE rating BETWEEN 1 AND 10)),
s AS (SELECT variable, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo0,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi0 FROM v GROUP BY variable),
e AS (SELECT variable, CAST(b AS INT) AS bin, lo0 + b * ((hi0 - lo0) / 20) AS lo, lo0 + (b + 1) * ((hi0 - lo0) / 20) AS hi, hi0
      FROM s, range(20) t(b))
SELECT e.variable, e.bin, e.lo, e.hi,
  (SELECT count(*) FROM v WHERE v.variable = e.variable AND v.x >= (CASE WHEN e.bin = 0 THEN -1e308 ELSE e.lo END)
     AND (v.x < e.hi OR (e.bin = 19 AND v.x <= e.hi0))) AS count
FROM e
