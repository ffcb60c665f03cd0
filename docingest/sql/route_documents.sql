-- Full-profile route and output name of every document.
WITH d AS (SELECT DISTINCT bucket, name, string_split(name, '.')[-1] AS t FROM extracted_pages),
     c AS (SELECT bucket, name, max(info_value) AS v FROM pdf_info
           WHERE info_key = '/Creator' GROUP BY bucket, name),
     r AS (SELECT d.bucket, d.name,
                  CASE WHEN d.t NOT IN ('pdf', 'docx') THEN 'reject'
                       WHEN d.t = 'pdf' AND NOT contains(lower(coalesce(c.v, '')), 'ocrmypdf') THEN 'ocr'
                       ELSE 'extract' END AS route
           FROM d LEFT JOIN c ON d.bucket = c.bucket AND d.name = c.name)
SELECT bucket, name, route,
       CASE route WHEN 'extract' THEN split_part(name, '.', 1) || '.txt'
                  WHEN 'ocr' THEN name END AS dest_name
FROM r
