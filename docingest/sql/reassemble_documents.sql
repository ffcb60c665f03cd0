-- Stored documents put back together from parts 1..p, p taken from part 1.
WITH r AS (SELECT *, TRY_CAST(regexp_extract(part_key, '_part_([0-9]+)$', 1) AS INTEGER) AS n
           FROM stored_parts),
     c AS (SELECT DocumentID, max(Parts) AS p FROM r WHERE n = 1 GROUP BY DocumentID),
     g AS (SELECT r.DocumentID, c.p,
                  count(DISTINCT r.n) FILTER (WHERE r.n BETWEEN 1 AND c.p) AS have,
                  string_agg(r.text, '' ORDER BY r.n, r.part_key)
                    FILTER (WHERE r.n BETWEEN 1 AND c.p) AS txt
           FROM r LEFT JOIN c ON r.DocumentID = c.DocumentID
           WHERE r.n IS NOT NULL
           GROUP BY r.DocumentID, c.p),
     o AS (SELECT DocumentID, CAST(p AS INTEGER) AS parts, coalesce(have = p, false) AS complete,
                  CASE WHEN have = p THEN coalesce(txt, '') END AS text
           FROM g)
SELECT DocumentID, parts, complete, text, CAST(length(text) AS BIGINT) AS n_chars
FROM o
