-- Stored object versions whose type, the text after the last '.', is exactly pdf or docx.
SELECT object_id, bucket, name, generation, size, regexp_extract(name, '[^.]*$') AS file_type
FROM bucket_objects
WHERE regexp_extract(name, '[^.]*$') IN ('pdf', 'docx')
