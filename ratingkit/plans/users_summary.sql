WITH p AS (SELECT user_id, r[1] AS location_country, r[2] AS location_state, r[3] AS location_city
  FROM (SELECT user_id, list_filter(r0, lambda x, i: x IS NULL OR list_position(r0, x) = i) AS r
        FROM (SELECT user_id, list_reverse(list_transform(list_transform(string_split(location, ','),
          lambda p: regexp_replace(lower(regexp_replace(p, '^[\t\n\x{0B}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0B}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[^a-zA-Z/ ]', '', 'g')),
          lambda p: CASE WHEN p IN ('n/a', '') THEN NULL ELSE p END)) AS r0 FROM readers))),
tc AS (SELECT location_country AS v, count(*) c FROM p WHERE location_country IS NOT NULL GROUP BY 1 ORDER BY c DESC, v LIMIT 1),
tl AS (SELECT location AS v, count(*) c FROM readers WHERE location IS NOT NULL GROUP BY 1 ORDER BY c DESC, v LIMIT 1)
SELECT count(*) AS n_users, count(age) AS n_with_age, 100.0 * count(age) / count(*) AS age_coverage_pct,
  min(age) AS min_age, max(age) AS max_age, avg(age) AS mean_age, quantile_cont(age, 0.5) AS median_age,
  (SELECT v FROM tc) AS top_country, (SELECT c FROM tc) AS top_country_count,
  (SELECT v FROM tl) AS top_location, (SELECT c FROM tl) AS top_location_count,
  count(*) FILTER (WHERE contains(lower(location), 'n/a')) AS na_locations
FROM readers
