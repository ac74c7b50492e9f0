WITH p AS (SELECT user_id, r[1] AS location_country, r[2] AS location_state, r[3] AS location_city
  FROM (SELECT user_id, list_filter(r0, lambda x, i: x IS NULL OR list_position(r0, x) = i) AS r
        FROM (SELECT user_id, list_reverse(list_transform(list_transform(string_split(location, ','),
          lambda p: regexp_replace(lower(regexp_replace(p, '^[\t\n\x{0B}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0B}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[^a-zA-Z/ ]', '', 'g')),
          lambda p: CASE WHEN p IN ('n/a', '') THEN NULL ELSE p END)) AS r0 FROM readers))), j AS (SELECT p.location_country AS country, r.age FROM p JOIN readers r USING (user_id) WHERE p.location_country IS NOT NULL),
s AS (SELECT country, count(*) AS n_users, count(age) AS n_with_age, avg(age) AS mean_age, quantile_cont(age, 0.5) AS median_age FROM j GROUP BY country)
SELECT country, CAST(row_number() OVER (ORDER BY n_users DESC, country) AS INT) AS rank, n_users, n_with_age, mean_age, median_age
FROM s ORDER BY n_users DESC, country LIMIT 10
