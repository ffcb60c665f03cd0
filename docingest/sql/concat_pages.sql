-- Each PDF's non-empty pages in page order, each ended by a newline.
WITH p AS (SELECT DISTINCT bucket, name, page_number, page_text
           FROM extracted_pages WHERE page_number IS NOT NULL)
SELECT bucket, name,
       coalesce(string_agg(page_text || chr(10), '' ORDER BY page_number)
                  FILTER (WHERE page_text <> ''), '') AS text,
       count(DISTINCT page_number) AS n_pages
FROM p
GROUP BY bucket, name
