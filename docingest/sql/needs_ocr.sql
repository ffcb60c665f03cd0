-- OCR decision of every PDF and DOCX, under the any-case and lower-case marker rules.
WITH d AS (SELECT DISTINCT bucket, name, string_split(name, '.')[-1] AS file_type FROM extracted_pages),
     c AS (SELECT bucket, name, max(info_value) AS v FROM pdf_info
           WHERE info_key = '/Creator' GROUP BY bucket, name)
SELECT d.bucket, d.name, d.file_type, c.v AS creator,
       d.file_type = 'pdf' AND NOT contains(lower(coalesce(c.v, '')), 'ocrmypdf') AS needs_ocr_full,
       d.file_type = 'pdf' AND NOT contains(coalesce(c.v, ''), 'ocrmypdf') AS needs_ocr_preview
FROM d LEFT JOIN c ON d.bucket = c.bucket AND d.name = c.name
WHERE d.file_type IN ('pdf', 'docx')
