-- Catalog keys whose rows repeat or disagree on CaseID or DocumentTypeID.
SELECT FileID,
       count(*) AS n_rows,
       count(DISTINCT CaseID) AS n_case_ids,
       count(DISTINCT DocumentTypeID) AS n_type_ids,
       min(CaseID) AS chosen_case_id,
       min(DocumentTypeID) AS chosen_type_id
FROM file_catalog
GROUP BY FileID
HAVING count(*) > 1 OR count(DISTINCT CaseID) > 1 OR count(DISTINCT DocumentTypeID) > 1
