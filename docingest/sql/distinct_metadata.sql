-- One row per catalog key: least non-null CaseID and DocumentTypeID, and the row count.
SELECT FileID, min(CaseID) AS CaseID, min(DocumentTypeID) AS DocumentTypeID, count(*) AS n_rows
FROM file_catalog
GROUP BY FileID
