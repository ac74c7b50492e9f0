SELECT CASE WHEN contains(img_url, '://') THEN split_part(img_url, '/', 3) ELSE 'N/A' END AS domain,
  count(*) AS n_books FROM (SELECT DISTINCT * FROM book_catalog) GROUP BY 1
