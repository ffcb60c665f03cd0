-- The /Creator entry of every document, '' when absent.
WITH d AS (SELECT DISTINCT bucket, name FROM extracted_pages),
     c AS (SELECT bucket, name, max(info_value) AS v FROM pdf_info
           WHERE info_key = '/Creator' GROUP BY bucket, name)
SELECT d.bucket, d.name, coalesce(c.v, '') AS value
FROM d LEFT JOIN c ON d.bucket = c.bucket AND d.name = c.name
