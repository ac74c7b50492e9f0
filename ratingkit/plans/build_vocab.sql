WITH cj AS (
  WITH rows AS (SELECT row_id, 'train' AS split, user_id, isbn, rating FROM (SELECT DISTINCT row_id, user_id, isbn, rating FROM book_ratings WHERE rating BETWEEN 1 AND 10)
                UNION ALL SELECT row_id, 'test', user_id, isbn, CAST(NULL AS INTEGER) FROM rating_requests),
  pu AS (WITH p AS (SELECT user_id, r[1] AS location_country, r[2] AS location_state, r[3] AS location_city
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
  LEFT JOIN ct ON p.location_city = ct.location_city),
a AS (SELECT user_id, CAST(coalesce(age, (SELECT age FROM (SELECT age, count(*) c FROM readers WHERE age IS NOT NULL GROUP BY age) ORDER BY c DESC, age LIMIT 1)) AS DOUBLE) AS a0 FROM readers),
b AS (SELECT user_id, CASE WHEN a0 < 19 THEN 19.0 WHEN a0 > 57 THEN 57.0 ELSE a0 END AS age FROM a)
SELECT b.user_id, b.age, floor(b.age / 10) * 10 AS age_range,
       imp.location_country, imp.location_state, imp.location_city
FROM b LEFT JOIN imp USING (user_id)),
  pb AS (WITH books AS (SELECT DISTINCT * FROM book_catalog)
SELECT isbn, book_title, book_author, publisher,
       coalesce(language, (SELECT language FROM (SELECT language, count(*) c FROM books WHERE language IS NOT NULL GROUP BY language) ORDER BY c DESC, language LIMIT 1)) AS language,
       split_part(CASE WHEN starts_with(category, '[') THEN substr(category, 2, greatest(length(category) - 2, 0)) ELSE category END, ', ', 1) AS category, year_of_publication,
       floor(year_of_publication / 10) * 10 AS publication_range
FROM books)
  SELECT rows.row_id, rows.split, rows.user_id, rows.isbn, rows.rating, pu.age, pu.age_range, pu.location_country, pu.location_state,
         pu.location_city, pb.book_title, pb.book_author, pb.publisher, pb.language, pb.category, pb.publication_range
  FROM rows LEFT JOIN pu ON rows.user_id = pu.user_id LEFT JOIN pb ON rows.isbn = pb.isbn), vocab AS (SELECT field, label, row_number() OVER (PARTITION BY field ORDER BY num NULLS LAST, label) - 1 AS idx
  FROM (SELECT DISTINCT 'user_id' AS field, coalesce(CAST(CAST(user_id AS BIGINT) AS VARCHAR), 'unknown') AS label, CAST(user_id AS BIGINT) AS num FROM cj UNION ALL SELECT DISTINCT 'age_range' AS field, coalesce(CAST(CAST(age_range AS BIGINT) AS VARCHAR), 'unknown') AS label, CAST(age_range AS BIGINT) AS num FROM cj UNION ALL SELECT DISTINCT 'publication_range' AS field, coalesce(CAST(CAST(publication_range AS BIGINT) AS VARCHAR), 'unknown') AS label, CAST(publication_range AS BIGINT) AS num FROM cj UNION ALL SELECT DISTINCT 'isbn' AS field, coalesce(CAST(isbn AS VARCHAR), 'unknown') AS label, CAST(NULL AS BIGINT) AS num FROM cj UNION ALL SELECT DISTINCT 'location_country' AS field, coalesce(CAST(location_country AS VARCHAR), 'unknown') AS label, CAST(NULL AS BIGINT) AS num FROM cj UNION ALL SELECT DISTINCT 'location_state' AS field, coalesce(CAST(location_state AS VARCHAR), 'unknown') AS label, CAST(NULL AS BIGINT) AS num FROM cj UNION ALL SELECT DISTINCT 'location_city' AS field, coalesce(CAST(location_city AS VARCHAR), 'unknown') AS label, CAST(NULL AS BIGINT) AS num FROM cj UNION ALL SELECT DISTINCT 'book_title' AS field, coalesce(CAST(book_title AS VARCHAR), 'unknown') AS label, CAST(NULL AS BIGINT) AS num FROM cj UNION ALL SELECT DISTINCT 'book_author' AS field, coalesce(CAST(book_author AS VARCHAR), 'unknown') AS label, CAST(NULL AS BIGINT) AS num FROM cj UNION ALL SELECT DISTINCT 'publisher' AS field, coalesce(CAST(publisher AS VARCHAR), 'unknown') AS label, CAST(NULL AS BIGINT) AS num FROM cj UNION ALL SELECT DISTINCT 'language' AS field, coalesce(CAST(language AS VARCHAR), 'unknown') AS label, CAST(NULL AS BIGINT) AS num FROM cj UNION ALL SELECT DISTINCT 'category' AS field, coalesce(CAST(category AS VARCHAR), 'unknown') AS label, CAST(NULL AS BIGINT) AS num FROM cj))
SELECT field, label, idx FROM vocab
