-- Never-counted catalog rows of document type 7 marked as pending; all rows kept.
SELECT FileID, CaseID, DocumentTypeID,
       CASE WHEN CharsCount IS NULL AND DocumentTypeID = 7 THEN 'pending.txt' ELSE Path END AS Path,
       POCCreateDate,
       CAST(CASE WHEN CharsCount IS NULL AND DocumentTypeID = 7 THEN 0 ELSE CharsCount END AS BIGINT)
         AS CharsCount
FROM file_catalog
