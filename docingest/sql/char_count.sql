-- Code points of every decoded text row.
SELECT DISTINCT bucket, name, page_number, CAST(length(page_text) AS BIGINT) AS n_chars
FROM extracted_pages
