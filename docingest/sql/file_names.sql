-- Every stored name under the naming rules: type, the three key rules and the output names.
WITH o AS (
    SELECT object_id, bucket, name,
           regexp_extract(name, '[^.]*$') AS file_type,
           regexp_extract(name, '[^/]*$') AS base_name
    FROM bucket_objects
)
SELECT object_id, bucket, name, file_type,
       file_type IN ('pdf', 'docx') AS supported,
       base_name,
       split_part(name, '_', 1) AS file_id_full,
       split_part(base_name, '.', 1) AS file_id_preview,
       split_part(name, '.', 1) AS file_id_stem,
       split_part(name, '.', 1) || '.txt' AS text_name_full,
       regexp_replace(base_name, '^(.*[^/])\.[^./]+$', '\1') || '.txt' AS text_name_preview,
       regexp_replace(name, '^(.*[^/])\.[^./]+$', '\1') || '.txt' AS text_name_basic,
       regexp_replace(base_name, '^(.*[^/])\.[^./]+$', '\1') || '.pdf' AS ocr_name_preview,
       bucket || '/' || name AS path
FROM o
