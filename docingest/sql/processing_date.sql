-- Every document stamped with the run date.
SELECT DISTINCT bucket, name, DATE '2024-01-01' AS POCCreateDate FROM extracted_pages
