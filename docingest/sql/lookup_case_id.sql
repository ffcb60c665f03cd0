-- CaseID of every catalogued document: least non-null value of its key's rows.
WITH d AS (SELECT DISTINCT bucket, name, split_part(name, '_', 1) AS file_id FROM extracted_pages),
     m AS (SELECT FileID, min(CaseID) AS CaseID FROM file_catalog GROUP BY FileID)
SELECT d.bucket, d.name, d.file_id, m.CaseID
FROM d JOIN m ON d.file_id = m.FileID
