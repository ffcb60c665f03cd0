-- Documents whose key has no catalog row.
WITH d AS (SELECT DISTINCT bucket, name, split_part(name, '_', 1) AS file_id FROM extracted_pages)
SELECT bucket, name, file_id, 'missing_metadata' AS reason
FROM d
WHERE NOT EXISTS (SELECT 1 FROM file_catalog c WHERE c.FileID = d.file_id)
