-- Each stored root name reduced to ASCII letters, digits and '-'.
SELECT bucket, regexp_replace(bucket, '[^a-zA-Z0-9-]', '', 'g') AS output_bucket
FROM (SELECT DISTINCT bucket FROM bucket_objects)
