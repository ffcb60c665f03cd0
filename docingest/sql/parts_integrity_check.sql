-- Per document checks of the stored parts.
WITH r AS (SELECT *, TRY_CAST(regexp_extract(part_key, '_part_([0-9]+)$', 1) AS INTEGER) AS n
           FROM stored_parts),
     g AS (SELECT DocumentID,
                  count(*) AS n_rows,
                  max(n) AS max_part,
                  count(DISTINCT Parts) AS n_parts_values,
                  CAST(greatest(max(n), 0) - count(DISTINCT n) FILTER (WHERE n >= 1) AS BIGINT) AS missing,
                  CAST(sum(CASE WHEN strlen(text) > 850000 THEN 1 ELSE 0 END) AS BIGINT) AS over_limit,
                  CAST(sum(CASE WHEN part_key <> DocumentID || '_part_' || CAST(n AS VARCHAR)
                                THEN 1 ELSE 0 END) AS BIGINT) AS bad_keys,
                  count(DISTINCT CharsCount) AS chars_values
           FROM r WHERE n IS NOT NULL GROUP BY DocumentID)
SELECT *, missing = 0 AND over_limit = 0 AND bad_keys = 0 AND n_parts_values = 1
          AND chars_values = 1 AS ok
FROM g
