-- Documents without a catalog row under their key, and the one catalog entry that shares a document number with them.
WITH d AS (SELECT DISTINCT bucket, name, split_part(name, '_', 1) AS file_id FROM extracted_pages),
     missing AS (SELECT * FROM d WHERE file_id NOT IN (SELECT FileID FROM file_catalog)),
     names AS (SELECT bucket, name, unnest(regexp_extract_all(name, '[0-9]+')) AS number FROM missing),
     keys AS (SELECT DISTINCT FileID, unnest(regexp_extract_all(FileID, '[0-9]+')) AS number FROM file_catalog),
     found AS (SELECT bucket, name, count(DISTINCT FileID) AS n, min(FileID) AS one
               FROM names JOIN keys USING (number) WHERE length(number) IN (7, 8) GROUP BY bucket, name),
     meta AS (SELECT FileID, min(CaseID) AS CaseID, min(DocumentTypeID) AS DocumentTypeID FROM file_catalog GROUP BY FileID)
SELECT m.bucket, m.name, m.file_id, coalesce(f.n, 0) AS n_candidates, meta.FileID AS catalog_id, meta.CaseID, meta.DocumentTypeID
FROM missing m
LEFT JOIN found f ON f.bucket = m.bucket AND f.name = m.name
LEFT JOIN meta ON f.n = 1 AND meta.FileID = f.one
