SELECT 'book_ratings' AS table_name, column_name, CAST(row_number() OVER () AS INT) AS position,
  CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
    WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BLOB' THEN 'binary' WHEN 'FLOAT' THEN 'float'
    ELSE lower(column_type) END AS data_type,
  (SELECT count(*) FROM book_ratings) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE book_ratings)) AS INT) AS n_columns
FROM (DESCRIBE book_ratings)
UNION ALL
SELECT 'readers' AS table_name, column_name, CAST(row_number() OVER () AS INT) AS position,
  CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
    WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BLOB' THEN 'binary' WHEN 'FLOAT' THEN 'float'
    ELSE lower(column_type) END AS data_type,
  (SELECT count(*) FROM readers) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE readers)) AS INT) AS n_columns
FROM (DESCRIBE readers)
UNION ALL
SELECT 'book_catalog' AS table_name, column_name, CAST(row_number() OVER () AS INT) AS position,
  CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
    WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BLOB' THEN 'binary' WHEN 'FLOAT' THEN 'float'
    ELSE lower(column_type) END AS data_type,
  (SELECT count(*) FROM book_catalog) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE book_catalog)) AS INT) AS n_columns
FROM (DESCRIBE book_catalog)
