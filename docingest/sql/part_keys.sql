-- Recomputed key, FileID and Path of each stored part, and whether they agree.
WITH r AS (SELECT *, TRY_CAST(regexp_extract(part_key, '_part_([0-9]+)$', 1) AS INTEGER) AS n
           FROM stored_parts),
     s AS (SELECT *, '_part_' || CAST(n AS VARCHAR) || '.txt' AS suffix FROM r),
     t AS (SELECT *, CASE WHEN ends_with(Path, suffix)
                          THEN left(Path, length(Path) - length(suffix)) END AS stem
           FROM s),
     k AS (SELECT part_key, FileID,
                  DocumentID || '_part_' || CAST(n AS VARCHAR) AS key,
                  stem || '_part_' || CAST(n AS VARCHAR) AS file_id,
                  stem || '_part_' || CAST(n AS VARCHAR) || '.txt' AS path
           FROM t)
SELECT part_key, key, file_id, path,
       coalesce(key = part_key AND file_id = FileID, false) AS consistent
FROM k
