SELECT isbn, coalesce(length(summary), 0)::BIGINT AS summary_chars,
  coalesce(len(regexp_extract_all(summary, '[^\t\n\x{0B}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')), 0)::BIGINT AS summary_words FROM (SELECT DISTINCT * FROM book_catalog)
