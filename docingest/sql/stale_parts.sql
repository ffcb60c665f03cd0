-- Stored parts numbered beyond the part count of their document's part 1.
WITH r AS (SELECT *, TRY_CAST(regexp_extract(part_key, '_part_([0-9]+)$', 1) AS INTEGER) AS n
           FROM stored_parts),
     c AS (SELECT DocumentID, max(Parts) AS current_parts FROM r WHERE n = 1 GROUP BY DocumentID)
SELECT r.part_key, r.DocumentID, r.n AS part_number, r.Parts, c.current_parts
FROM r JOIN c ON r.DocumentID = c.DocumentID
WHERE r.n > c.current_parts
