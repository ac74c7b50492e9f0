SELECT DISTINCT * FROM book_catalog
