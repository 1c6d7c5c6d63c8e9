-- The newest edition of each file.
SELECT file_id, file_kind, city
FROM csv_files
QUALIFY row_number() OVER (PARTITION BY file_kind, file_name ORDER BY issued_at DESC, file_id DESC) = 1
