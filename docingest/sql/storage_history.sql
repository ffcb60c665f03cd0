-- Files and bytes each bucket held at the end of every day.
WITH e AS (SELECT DISTINCT event_id, event_type, bucket, name, generation, size,
                  CAST(timezone('UTC', event_time) AS DATE) AS day
           FROM upload_events),
     days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM e),
     newest AS (SELECT days.day, bucket, name, max(generation) AS generation, arg_max(size, generation) AS size
                FROM days JOIN e ON e.day <= days.day AND event_type = 'OBJECT_FINALIZE'
                GROUP BY ALL),
     held AS (SELECT n.* FROM newest n
              WHERE NOT EXISTS (SELECT 1 FROM e
                                WHERE event_type = 'OBJECT_DELETE' AND e.bucket = n.bucket AND e.name = n.name
                                  AND e.generation = n.generation AND e.day <= n.day))
SELECT b.bucket, days.day, count(held.name) AS n_files, CAST(coalesce(sum(held.size), 0) AS BIGINT) AS n_bytes
FROM (SELECT DISTINCT bucket FROM e) b CROSS JOIN days
LEFT JOIN held ON held.bucket = b.bucket AND held.day = days.day
GROUP BY ALL
