-- Catalog after a preview run: each key's latest supported document sets Path and the date.
WITH d AS (SELECT bucket, name, max(source_modified) AS sm,
                  string_split(name, '.')[-1] AS t, string_split(name, '/')[-1] AS base
           FROM extracted_pages GROUP BY bucket, name),
     c AS (SELECT bucket, name, max(info_value) AS v FROM pdf_info
           WHERE info_key = '/Creator' GROUP BY bucket, name),
     s AS (SELECT d.*, split_part(d.base, '.', 1) AS catalog_key,
                  regexp_replace(d.base, '([^/])\.[^./]+$', '\1')
                    || CASE WHEN d.t = 'pdf' AND NOT contains(coalesce(c.v, ''), 'ocrmypdf')
                            THEN '.pdf' ELSE '.txt' END AS dest_name
           FROM d LEFT JOIN c ON d.bucket = c.bucket AND d.name = c.name
           WHERE d.t IN ('pdf', 'docx')),
     w AS (SELECT catalog_key, dest_name FROM s
           QUALIFY row_number() OVER (PARTITION BY catalog_key ORDER BY sm DESC, name DESC, bucket DESC) = 1)
SELECT f.FileID, f.CaseID, f.DocumentTypeID,
       CASE WHEN w.catalog_key IS NOT NULL THEN w.dest_name ELSE f.Path END AS Path,
       CASE WHEN w.catalog_key IS NOT NULL THEN DATE '2024-01-01' ELSE f.POCCreateDate END AS POCCreateDate,
       f.CharsCount
FROM file_catalog f LEFT JOIN w ON f.FileID = w.catalog_key
