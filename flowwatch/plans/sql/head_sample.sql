-- First 5000 rows of the 20 first capture files by name.
WITH f AS (SELECT DISTINCT source_file FROM flow_records ORDER BY source_file::BLOB LIMIT 20)
SELECT record_id, source_file, file_row, label FROM flow_records
WHERE source_file IN (SELECT source_file FROM f) AND file_row <= 5000
