-- Each delivered file once.
SELECT DISTINCT file_id, file_kind, file_name, city, issued_at FROM csv_files
