-- Catalog rows (repeats kept) whose key is a document key of the decoded text.
SELECT FileID, CaseID, DocumentTypeID
FROM file_catalog
WHERE FileID IN (SELECT split_part(name, '_', 1) FROM extracted_pages)
