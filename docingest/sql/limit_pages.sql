-- First ten pages of each document by page number, empty pages counted.
WITH p AS (SELECT DISTINCT bucket, name, page_number, page_text
           FROM extracted_pages WHERE page_number IS NOT NULL)
SELECT bucket, name, page_number, page_text
FROM p
QUALIFY row_number() OVER (PARTITION BY bucket, name ORDER BY page_number) <= 10
