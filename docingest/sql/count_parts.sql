-- UTF-8 bytes of each document's text (body, then non-empty pages each plus a newline)
-- and the number of 1,000-byte parts it makes.
WITH p AS (SELECT DISTINCT bucket, name, page_number, page_text FROM extracted_pages),
     s AS (SELECT bucket, name,
                  CAST(sum(CASE WHEN page_number IS NULL THEN coalesce(strlen(page_text), 0)
                                WHEN page_text <> '' THEN strlen(page_text) + 1
                                ELSE 0 END) AS BIGINT) AS n_bytes
           FROM p GROUP BY bucket, name)
SELECT bucket, name, n_bytes, CAST(ceil(n_bytes / 1000) AS INTEGER) AS parts
FROM s
