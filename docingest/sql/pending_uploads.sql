-- Live latest version of every name from at-least-once, unordered notifications.
WITH e AS (SELECT DISTINCT event_id, event_type, bucket, name, generation, size, event_time
           FROM upload_events),
     fin AS (SELECT bucket, name, generation, size, event_time FROM e
             WHERE event_type = 'OBJECT_FINALIZE'
             QUALIFY row_number() OVER (PARTITION BY bucket, name
                                        ORDER BY generation DESC, size DESC, event_time DESC) = 1)
SELECT bucket, name, generation, size,
       timezone('UTC', event_time) AS uploaded_at  -- the instant as a UTC wall-clock time
FROM fin
WHERE NOT EXISTS (SELECT 1 FROM e
                  WHERE e.event_type = 'OBJECT_DELETE' AND e.bucket = fin.bucket
                    AND e.name = fin.name AND e.generation = fin.generation)
