-- UTF-8 encoding and byte count of every decoded text row.
SELECT DISTINCT bucket, name, page_number, encode(page_text) AS bytes,
       CAST(strlen(page_text) AS BIGINT) AS n_bytes
FROM extracted_pages
