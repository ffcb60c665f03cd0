-- PDF pages holding some text (pages of blanks included).
SELECT DISTINCT bucket, name, page_number, page_text
FROM extracted_pages
WHERE page_number IS NOT NULL AND page_text IS NOT NULL AND page_text <> ''
