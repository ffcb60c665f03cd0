-- PDFs without the lower-case OCR marker, with hand-over names and page counts.
WITH d AS (SELECT bucket, name, count(DISTINCT page_number) AS n_pages
           FROM extracted_pages GROUP BY bucket, name),
     c AS (SELECT bucket, name, max(info_value) AS v FROM pdf_info
           WHERE info_key = '/Creator' GROUP BY bucket, name)
SELECT d.bucket, d.name,
       regexp_replace(string_split(d.name, '/')[-1], '([^/])\.[^./]+$', '\1') || '.pdf' AS ocr_name,
       d.n_pages
FROM d LEFT JOIN c ON d.bucket = c.bucket AND d.name = c.name
WHERE string_split(d.name, '.')[-1] = 'pdf' AND NOT contains(coalesce(c.v, ''), 'ocrmypdf')
