-- Rank of each stored part within its document, by numeric part number.
WITH r AS (SELECT part_key, DocumentID,
                  TRY_CAST(regexp_extract(part_key, '_part_([0-9]+)$', 1) AS INTEGER) AS n
           FROM stored_parts)
SELECT part_key, DocumentID, n AS part_number,
       CAST(rank() OVER (PARTITION BY DocumentID ORDER BY n) AS INTEGER) AS rank
FROM r
WHERE n IS NOT NULL
