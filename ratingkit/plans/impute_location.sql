WITH p AS (SELECT user_id, r[1] AS location_country, r[2] AS location_state, r[3] AS location_city
  FROM (SELECT user_id, list_filter(r0, lambda x, i: x IS NULL OR list_position(r0, x) = i) AS r
        FROM (SELECT user_id, list_reverse(list_transform(list_transform(string_split(location, ','),
          lambda p: regexp_replace(lower(regexp_replace(p, '^[\t\n\x{0B}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0B}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[^a-zA-Z/ ]', '', 'g')),
          lambda p: CASE WHEN p IN ('n/a', '') THEN NULL ELSE p END)) AS r0 FROM readers))),
cs AS (SELECT location_state, arg_min(location_country, (-c, location_country)) AS v
       FROM (SELECT location_state, location_country, count(*) c FROM p
             WHERE location_country IS NOT NULL GROUP BY ALL) GROUP BY location_state),
stc AS (SELECT location_city, location_country, arg_min(location_state, (-c, location_state)) AS v
        FROM (SELECT location_city, location_country, location_state, count(*) c FROM p
              WHERE location_state IS NOT NULL AND location_country IS NOT NULL GROUP BY ALL)
        GROUP BY location_city, location_country),
st AS (SELECT location_city, arg_min(location_state, (-c, location_state)) AS v
       FROM (SELECT location_city, location_state, count(*) c FROM p
             WHERE location_state IS NOT NULL GROUP BY ALL) GROUP BY location_city),
ct AS (SELECT location_city, arg_min(location_country, (-c, location_country)) AS v
       FROM (SELECT location_city, location_country, count(*) c FROM p
             WHERE location_country IS NOT NULL GROUP BY ALL) GROUP BY location_city),
imp AS (
  SELECT p.user_id,
    CASE WHEN p.location_state IS NOT NULL AND p.location_country IS NULL THEN cs.v
         WHEN p.location_city IS NOT NULL AND p.location_state IS NULL AND p.location_country IS NULL THEN ct.v
         ELSE p.location_country END AS location_country,
    CASE WHEN p.location_city IS NOT NULL AND p.location_country IS NOT NULL AND p.location_state IS NULL THEN stc.v
         WHEN p.location_city IS NOT NULL AND p.location_state IS NULL AND p.location_country IS NULL THEN st.v
         ELSE p.location_state END AS location_state,
    p.location_city
  FROM p
  LEFT JOIN cs ON p.location_state = cs.location_state
  LEFT JOIN stc ON p.location_city = stc.location_city AND p.location_country = stc.location_country
  LEFT JOIN st ON p.location_city = st.location_city
  LEFT JOIN ct ON p.location_city = ct.location_city)
SELECT * FROM imp
